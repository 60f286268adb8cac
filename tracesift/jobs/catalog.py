"""The catalogue of every signature ever seen, updated incrementally from each day's records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    collect_list,
    concat,
    expr,
    lit,
    size,
    struct,
    substring_index,
    when,
)

from tracesift.functions.times import DAY, format_timestamp, window_start
from tracesift.schema import SIGNATURE_FIELDS, string_columns_ddl
from tracesift.sources.tables import PartitionedTable, unique_write_name

ENTRIES_SCHEMA = f"{string_columns_ddl(SIGNATURE_FIELDS)}, total_number bigint, first_seen string, last_seen string, sources array<string>"

# An entry's `sources` lists the days merged into it, plus this marker if it was loaded from the signature store.
STORE_SOURCE = "store"


class Catalog:
    """A table with one row per signature: its total count, first and last seen times, and `status`.

    The status is 'kept' if seen only in the signature store, 'inserted' if only in merged records, and 'updated' if
    in both. Each entry tracks the days already counted, so daily merges are idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = PartitionedTable(
            spark, path, f"{ENTRIES_SCHEMA}, status string", "status"
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("sources")

    def start_from(self, signatures: DataFrame) -> None:
        """Seed the catalogue with existing signatures from the signature store."""
        by_signature = signatures.groupBy(*SIGNATURE_FIELDS)
        self._merge(
            by_signature.agg(
                _build_change_struct(
                    F.sum("number"),
                    F.min("date_time"),
                    F.max("date_time"),
                    lit(STORE_SOURCE),
                )
            )
        )

    def merge_days(self, records: DataFrame) -> None:
        """Upsert the changes for every UTC day in `records` in a single pass. The days must be complete."""
        self._merge(compute_daily_changes(records))

    def _merge(self, changes: DataFrame) -> None:
        stored_entry = struct(
            "total_number", "first_seen", "last_seen", "sources"
        ).alias("stored")
        unapplied_changes = expr(
            "filter(changes, new -> NOT arrays_overlap(new.sources, flatten(stored.sources)))"
        )
        entries = (
            changes.unionByName(
                self._table.read().select(*SIGNATURE_FIELDS, stored_entry),
                allowMissingColumns=True,
            )
            .groupBy(*SIGNATURE_FIELDS)
            .agg(
                collect_list("stored").alias("stored"),
                collect_list("change").alias("changes"),
            )
            .withColumn("parts", concat("stored", unapplied_changes))
            .selectExpr(
                *SIGNATURE_FIELDS,
                "aggregate(parts.total_number, 0L, (total, number) -> total + number) AS total_number",
                "array_min(parts.first_seen) AS first_seen",
                "array_max(parts.last_seen) AS last_seen",
                "sort_array(flatten(parts.sources)) AS sources",
            )
        )
        status = when(~array_contains("sources", STORE_SOURCE), "inserted").when(
            size("sources") > 1, "updated"
        )
        entries = entries.withColumn("status", status.otherwise("kept"))
        self._table.replace(unique_write_name("merge"), entries, self._table.keys())


def compute_daily_changes(records: DataFrame) -> DataFrame:
    """Aggregate `records` into one catalogue `change` per signature and day."""
    first_seen = format_timestamp(F.min("arrived_at"))
    last_seen = format_timestamp(F.max("arrived_at"))
    daily_groups = records.groupBy(
        *SIGNATURE_FIELDS, window_start("arrived_at", DAY).alias("day")
    )
    return daily_groups.agg(
        _build_change_struct(
            F.count("stack_trace_01"),
            first_seen,
            last_seen,
            substring_index(first_seen, " ", 1),
        )
    ).drop("day")


def _build_change_struct(
    count: Column, first_seen: Column, last_seen: Column, source: Column
) -> Column:
    fields = {
        "total_number": count,
        "first_seen": first_seen,
        "last_seen": last_seen,
        "sources": array(source),
    }
    return struct(*(value.alias(name) for name, value in fields.items())).alias(
        "change"
    )
