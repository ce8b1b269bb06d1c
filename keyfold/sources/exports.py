"""Readers for exported Parquet tables: topic messages, document files, ingest marks, keyed tables and a change feed."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from keyfold.functions.numbers import finite_or_null
from keyfold.plans.catalog import (
    CHANGE_FEED,
    CUSTOMER_TABLES,
    DOCUMENT_FILES,
    MARKS,
    MESSAGES,
)
from keyfold.plans.tables import Table, schema_ddl
from keyfold.session import configure_session

# Exports of these tables contain exact duplicate rows. All others have one row per key.
TABLES_WITH_DUPLICATES = frozenset({"Usage", "Billing"})


class Exports:
    """Reads the tables in ``folder`` with their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure_session(spark)
        self.folder = str(folder).rstrip("/")
        self.topic_path = f"{self.folder}/topic_messages.parquet"
        self.feed_path = f"{self.folder}/change_records.parquet"

    def _read(self, path: str, table: Table) -> DataFrame:
        return self.spark.read.schema(schema_ddl(table.columns)).parquet(path)

    def messages(self) -> DataFrame:
        return self._read(self.topic_path, MESSAGES)

    def change_records(self) -> DataFrame:
        return self._read(self.feed_path, CHANGE_FEED)

    def document_files(self) -> DataFrame:
        return self._read(f"{self.folder}/document_files.parquet", DOCUMENT_FILES)

    def marks(self) -> DataFrame:
        return self._read(f"{self.folder}/ingest_marks.parquet", MARKS)

    def table(self, table: Table, keep_copies: bool = False) -> DataFrame:
        """Read a keyed table, deduplicated unless ``keep_copies`` is set. NaN and infinite doubles become null."""
        df = self._read(
            f"{self.folder}/stored_{table.name.lower()}.parquet", table
        ).selectExpr(
            *(
                (
                    f"{finite_or_null(c.name)} AS {c.name}"
                    if c.type == "double"
                    else c.name
                )
                for c in table.columns
            )
        )
        if keep_copies or table.name not in TABLES_WITH_DUPLICATES:
            return df
        # Rows with the same key are identical. Excluding fixed-width columns from the comparison
        # lets Spark prune them, but excluding a string would force a sort aggregate instead of a hash aggregate.
        return df.dropDuplicates(
            [c.name for c in table.columns if c.name in table.key or c.type == "string"]
        )

    def tables(
        self, tables: Iterable[Table] = CUSTOMER_TABLES, keep_copies: bool = False
    ) -> dict[Table, DataFrame]:
        return {table: self.table(table, keep_copies) for table in tables}
