"""Turn streams of nested JSON documents into keyed tables and their change history."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from keyfold.jobs.archive import backfill
from keyfold.jobs.end_to_end import run_pipeline
from keyfold.jobs.extend import evolve_store_schema
from keyfold.jobs.publish import publish_files
from keyfold.jobs.retention import expire_history
from keyfold.jobs.retry import build_recovery_report, retry_orphans
from keyfold.jobs.setup import create_tables, describe_tables
from keyfold.jobs.upkeep import delete_with_descendants
from keyfold.plans.catalog import MESSAGES
from keyfold.plans.mapping import (
    GateRule,
    Mapping,
    MappingError,
    Precedence,
    load_mapping,
)
from keyfold.plans.tables import schema_ddl
from keyfold.queries import named_queries
from keyfold.session import get_session
from keyfold.sources.files import read_document_files
from keyfold.sources.store import Store
from keyfold.streaming.ingest import Ingestion, finish_ingestion, start_ingestion
from keyfold.streaming.intake import after_drain, at_mark_count
from keyfold.streaming.replicate import start_replication
from keyfold.streaming.runner import Schedule

_MAX_DISPLAY_ROWS = 10_000


def _load_mapping_from_args(args: argparse.Namespace) -> Mapping:
    overrides = {
        name: value for name in ("gate", "precedence") if (value := getattr(args, name))
    }
    return load_mapping(*args.mapping, **overrides)


def _build_schedule(args: argparse.Namespace) -> Schedule:
    limits = (args.files_per_batch, args.bytes_per_batch)
    return Schedule(
        args.interval, args.until_caught_up, *limits, keep_snapshots=args.keep_snapshots
    )


def _read_archive(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return spark.read.schema(schema_ddl(MESSAGES.columns)).parquet(
        args.source, recursiveFileLookup=True
    )


def _setup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create a mapping's keyed and history tables, the staging log and the marks, where absent."""
    tables = _load_mapping_from_args(args).tables
    describe_tables(
        create_tables(Store(spark, args.store), tables, with_history=tables)
    ).show(_MAX_DISPLAY_ROWS, False)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the elements of JSON array files as messages under TOPIC/messages."""
    print(
        publish_files(
            read_document_files(spark, args.files), Store(spark, args.topic)
        ).appended
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream messages into keyed tables, resuming where the last run stopped."""
    ingestion = Ingestion(
        _load_mapping_from_args(args),
        args.pane_seconds,
        args.capture_changes,
        args.drain_signals,
    )
    stop_when = (
        after_drain
        if args.stop_after_drain
        else args.stop_at_marks and at_mark_count(args.stop_at_marks)
    )
    schedule = replace(_build_schedule(args), stop_when=stop_when)
    store = Store(spark, args.store)
    start_ingestion(args.source, ingestion, store, schedule).awaitTermination()
    if args.until_caught_up and not stop_when:
        finish_ingestion(ingestion, store)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest a whole message archive in one batch, and account for every row."""
    backfill(
        _read_archive(spark, args),
        _load_mapping_from_args(args),
        Store(spark, args.store),
    ).show(_MAX_DISPLAY_ROWS, False)


def _retry(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the rejected orphans whose parents have arrived since. Ingestion must be stopped meanwhile."""
    ingestion = Ingestion(
        _load_mapping_from_args(args), capture_changes=args.capture_changes
    )
    build_recovery_report(retry_orphans(ingestion, Store(spark, args.store))).show(
        _MAX_DISPLAY_ROWS, False
    )


def _extend(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the columns and tables that a mapping has gained, and fill them from a message archive."""
    print(
        evolve_store_schema(
            Store(spark, args.store),
            _load_mapping_from_args(args),
            _read_archive(spark, args),
        ).written
    )


def _delete(spark: SparkSession, args: argparse.Namespace) -> None:
    """Delete a table's rows that meet a condition, with all rows under them, and record that in the change feed."""
    snapshot = Store(spark, args.store).snapshot()
    chosen = {snapshot.tables[args.table]: snapshot.read(args.table).filter(args.where)}
    delete_with_descendants(chosen, snapshot.store).groupBy("table_name").count().show(
        _MAX_DISPLAY_ROWS, False
    )


def _expire(spark: SparkSession, args: argparse.Namespace) -> None:
    """Expire all but the newest snapshots, and print the folders that can now be removed."""
    print(*expire_history(Store(spark, args.store), args.keep).left, sep="\n")


def _replicate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream a change feed into the history tables that setup made."""
    dataset = Store(spark, args.store)
    start_replication(
        args.feed,
        dataset,
        args.start_at,
        _load_mapping_from_args(args).tables,
        _build_schedule(args),
    ).awaitTermination()


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Go the whole way from document files to history tables, under ROOT."""
    deployment = run_pipeline(
        read_document_files(spark, args.files), _load_mapping_from_args(args), args.root
    )
    print(deployment.history.snapshot().appended)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a Spark SQL statement on the tables of one snapshot of a store."""
    Store(spark, args.store).snapshot(args.commit).create_views()
    spark.sql(args.statement).show(args.rows, False)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of exported tables."""
    result = named_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, False)


def _instant(text: str) -> datetime:
    instant = datetime.fromisoformat(text)
    if instant.tzinfo is None:
        raise argparse.ArgumentTypeError("needs a zone, as in 2025-02-01T00:00:00Z")
    return instant


def _build_parser() -> argparse.ArgumentParser:
    mapped = argparse.ArgumentParser(add_help=False)
    mapped.add_argument(
        "--mapping",
        action="append",
        required=True,
        help="a mapping file; may be repeated",
    )
    mapped.add_argument(
        "--gate", choices=get_args(GateRule), help="override the mapping's gate"
    )
    mapped.add_argument(
        "--precedence",
        choices=get_args(Precedence),
        help="override the mapping's precedence",
    )
    streamed = argparse.ArgumentParser(add_help=False)
    streamed.add_argument(
        "--interval",
        type=float,
        default=Schedule.interval_seconds,
        help="seconds between batches",
    )
    streamed.add_argument(
        "--until-caught-up",
        action="store_true",
        help="end once the backlog is worked off",
    )
    streamed.add_argument(
        "--files-per-batch", type=int, help="the most files that a batch takes"
    )
    streamed.add_argument(
        "--bytes-per-batch",
        type=int,
        help="the most bytes that a batch takes, in whole files",
    )
    streamed.add_argument(
        "--keep-snapshots",
        type=int,
        metavar="N",
        help="expire older snapshots while running",
    )
    captured = argparse.ArgumentParser(add_help=False)
    captured.add_argument(
        "--capture-changes",
        action="store_true",
        help="write a change feed to STORE/change_feed",
    )
    shown = argparse.ArgumentParser(add_help=False)
    shown.add_argument("--rows", type=int, default=20, help="how many rows to print")

    parser = argparse.ArgumentParser(prog="keyfold", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable, folders: Sequence[str], *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        own = commands.add_parser(
            run.__name__.lstrip("_"),
            parents=parents,
            help=run.__doc__,
            description=run.__doc__,
        )
        own.set_defaults(run=run)
        for folder in folders:
            own.add_argument(f"--{folder}", required=True, help="a folder")
        return own

    command(_setup, ["store"], mapped)
    command(_publish, ["files", "topic"])
    ingest = command(_ingest, ["source", "store"], mapped, streamed, captured)
    ingest.add_argument(
        "--pane-seconds",
        type=int,
        help="write an entity's rows per pane and table all or nothing",
    )
    ingest.add_argument(
        "--drain-signals",
        action="store_true",
        help="write a drain signal for every sentinel",
    )
    stop = ingest.add_mutually_exclusive_group()
    stop.add_argument(
        "--stop-after-drain",
        action="store_true",
        help="end with the first batch that holds a sentinel",
    )
    stop.add_argument(
        "--stop-at-marks", type=int, metavar="N", help="end once N marks are saved"
    )
    command(_backfill, ["source", "store"], mapped)
    command(_retry, ["store"], mapped, captured)
    command(_extend, ["source", "store"], mapped)
    delete = command(_delete, ["store"])
    delete.add_argument("--table", required=True)
    delete.add_argument("--where", required=True, help="a Spark SQL condition")
    command(_expire, ["store"]).add_argument(
        "--keep", type=int, required=True, help="how many snapshots stay"
    )
    replicate = command(_replicate, ["feed", "store"], mapped, streamed)
    replicate.add_argument(
        "--start-at",
        type=_instant,
        help="leave out records committed before this instant",
    )
    command(_run, ["files", "root"], mapped)
    sql = command(_sql, ["store"], shown)
    sql.add_argument("statement")
    sql.add_argument(
        "--commit", type=int, help="read the tables as this commit left them"
    )
    query = command(_query, ["data"], shown)
    query.add_argument(
        "name",
        choices=sorted(named_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query.add_argument(
        "--output", help="a new folder to write the whole result to, as Parquet"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.run(get_session(), args)
    except MappingError as error:
        parser.error(str(error))
