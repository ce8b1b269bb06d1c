"""Reports on support tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.functions.times import truncate_to_month
from keyfold.plans.catalog import DEVICES


def summarize_resolution_times(tickets: DataFrame) -> DataFrame:
    """Summarize ticket volume and days to resolution per month and issue type.

    Percentiles are exact. They are computed from a histogram of days to resolution, which stays small
    regardless of the number of tickets in a group.
    """
    histogram = tickets.groupBy(
        F.expr(f"{truncate_to_month('created_at')} AS created_month"),
        "issue_type",
        F.expr(
            "IF(resolved_at >= created_at, datediff(resolved_at, created_at), NULL) AS days"
        ),
    ).agg(
        F.expr("count(*) AS tickets"),
        F.expr("count_if(resolved_at IS NULL) AS unresolved"),
        F.expr("count_if(resolved_at >= created_at) AS timed"),
    )
    partition_clause = "PARTITION BY created_month, issue_type"
    return (
        histogram.selectExpr(
            "*",
            f"sum(timed) OVER ({partition_clause} ORDER BY days) AS so_far",
            f"sum(timed) OVER ({partition_clause}) total",
        )
        .groupBy("created_month", "issue_type")
        .agg(
            *(
                F.expr(f"sum({name}) AS {name}")
                for name in ("tickets", "unresolved", "timed")
            ),
            F.expr("try_divide(sum(days * timed), sum(timed)) AS mean_days"),
            F.expr("min(IF(so_far * 100 >= total * 50, days, NULL)) AS median_days"),
            F.expr("min(IF(so_far * 100 >= total * 90, days, NULL)) AS p90_days"),
        )
    )


def compute_ticket_rate_by_model(devices: DataFrame, tickets: DataFrame) -> DataFrame:
    """Compute tickets per device for each brand and model, including those with no tickets."""
    ticket_counts = (
        tickets.filter("device_id IS NOT NULL")
        .groupBy(*DEVICES.key)
        .agg(F.expr("count(*) AS tickets"))
    )
    return (
        devices.join(ticket_counts, list(DEVICES.key), "left")
        .groupBy("brand", "model")
        .agg(
            F.expr("count(*) AS devices"),
            F.expr("count(tickets) AS devices_with_tickets"),
            F.expr("coalesce(sum(tickets), 0) AS tickets"),
        )
        .selectExpr("*", "tickets / devices AS tickets_per_device")
    )
