"""Run the streaming monitors over an exported topic or change feed and return their output tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyfold.plans.catalog import ACCOUNTS, FULL_MAPPING, PLANS
from keyfold.queries._run import feed_source, open_run, topic_source
from keyfold.streaming import feed_monitors, topic_monitors


def stream_message_health(
    spark: SparkSession, data_dir: str, out: str | None = None, batches: int = 1
) -> DataFrame:
    """Compute hourly counts and byte totals for valid, unusable and control messages."""
    exports, store = open_run(spark, data_dir, out)
    source, schedule = topic_source(exports, batches)
    topic_monitors.start_message_health(
        source, FULL_MAPPING, store, schedule
    ).awaitTermination()
    return store.read(topic_monitors.MESSAGE_HEALTH.name)


def stream_update_bursts(
    spark: SparkSession, data_dir: str, out: str | None = None, batches: int = 1
) -> DataFrame:
    """Group each entity's messages into session windows with a 30-minute inactivity gap."""
    exports, store = open_run(spark, data_dir, out)
    source, schedule = topic_source(exports, batches)
    topic_monitors.start_update_bursts(
        source, FULL_MAPPING, store, schedule
    ).awaitTermination()
    return store.read(topic_monitors.UPDATE_BURSTS.name)


def stream_change_rates(
    spark: SparkSession, data_dir: str, out: str | None = None, batches: int = 1
) -> DataFrame:
    """Count changes per table and mod type in one-hour windows sliding every 15 minutes."""
    exports, store = open_run(spark, data_dir, out)
    source, schedule = feed_source(exports, batches)
    feed_monitors.start_change_rates(source, store, schedule).awaitTermination()
    return store.read(feed_monitors.CHANGE_RATES.name)


def stream_balance_totals(
    spark: SparkSession, data_dir: str, out: str | None = None, batches: int = 1
) -> DataFrame:
    """Maintain account counts and balances per status, handling late-arriving changes, duplicates and deletes."""
    exports, store = open_run(spark, data_dir, out)
    source, schedule = feed_source(exports, batches)
    feed_monitors.start_balance_totals(
        source, exports.table(ACCOUNTS), store, schedule
    ).awaitTermination()
    return store.read(feed_monitors.BALANCE_TOTALS.name)


def stream_overage_alerts(
    spark: SparkSession, data_dir: str, out: str | None = None, batches: int = 1
) -> DataFrame:
    """Emit an alert for every usage change that exceeds its plan's data allowance."""
    exports, store = open_run(spark, data_dir, out)
    source, schedule = feed_source(exports, batches)
    feed_monitors.start_overage_alerts(
        source, exports.table(PLANS), store, schedule
    ).awaitTermination()
    return store.read(feed_monitors.OVERAGE_ALERTS.name)


def stream_tickets_after_device_change(
    spark: SparkSession, data_dir: str, out: str | None = None, batches: int = 1
) -> DataFrame:
    """Join new tickets to device changes on the same account in the preceding week."""
    exports, store = open_run(spark, data_dir, out)
    source, schedule = feed_source(exports, batches)
    feed_monitors.start_tickets_after_device_change(
        source, store, schedule
    ).awaitTermination()
    return store.read(feed_monitors.TICKET_DEVICE_PAIRS.name)
