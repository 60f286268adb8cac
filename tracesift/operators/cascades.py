"""Detect faults that tend to follow another fault on the same host, so related alerts can be treated as one incident."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    lag,
    spark_partition_id,
    struct,
    unix_micros,
)

from tracesift.defaults import AGGREGATE_BATCH_INTERVAL, MIN_REPEATS
from tracesift.functions.text import extract_fault_fields
from tracesift.functions.times import to_micros
from tracesift.operators.lookups import Lookup
from tracesift.operators.ranking import running_totals
from tracesift.operators.signatures import has_trace
from tracesift.session import materialize


def find_cascades(
    records: DataFrame,
    within: timedelta = AGGREGATE_BATCH_INTERVAL,
    min_repeats: int = MIN_REPEATS,
) -> DataFrame:
    """Return (lead, next) fault pairs where the next fault follows at least `min_repeats` of the lead's records.

    A fault follows a record if it arrives later on the same host, with a delay of at most `within`. Each fault is
    identified by its lowest record id. `lift` is the fraction of the lead's records that the next fault follows,
    divided by the same fraction across all faults other than the next fault.
    """
    slot_micros = to_micros(within)
    traces = records.where(col("host").isNotNull() & has_trace())
    traces = traces.select(
        "record_id",
        "host",
        *extract_fault_fields(),
        unix_micros("arrived_at").alias("at"),
    )
    fault_key = ["exception_class", "first_frame"]
    faults = Lookup(
        traces.groupBy(*fault_key).agg(
            F.min("record_id").alias("id"), count("*").alias("all_records")
        ),
        fault_key,
    )
    arrivals = materialize(
        faults.join(traces)
        .groupBy(
            "host",
            "id",
            "all_records",
            "at",
            expr(f"at - pmod(at, {slot_micros}) AS slot"),
        )
        .agg(count("*").alias("records"))
    )
    intervals = materialize(_build_lookback_intervals(arrivals, slot_micros))

    def build_fault_lookup(role: str) -> Lookup:
        fields = (
            f"id AS {role}_id",
            f"exception_class AS {role}_exception",
            f"first_frame AS {role}_frame",
        )
        return Lookup(
            faults.facts.selectExpr(*fields, f"all_records AS {role}_records"),
            [f"{role}_id"],
        )

    leads = arrivals.where(col("all_records") >= min_repeats)
    pairs = _pairs(leads, intervals).where(col("followed_records") >= min_repeats)
    for lookup in (
        build_fault_lookup("lead"),
        build_fault_lookup("next"),
        Lookup(_count_followed_records(arrivals, intervals), ["next_id"]),
    ):
        pairs = lookup.join(pairs)
    other_record_count = faults.facts.agg(F.sum("all_records")).scalar() - col(
        "next_records"
    )
    lift = (
        col("followed_records")
        / col("lead_records")
        / (col("all_followed") / other_record_count)
    )
    pair_cols = (
        "lead_id",
        "next_id",
        "lead_exception",
        "lead_frame",
        "next_exception",
        "next_frame",
    )
    return pairs.select(
        *pair_cols, "followed_records", "hosts", "lead_records", lift.alias("lift")
    )


def _build_lookback_intervals(arrivals: DataFrame, slot_micros: int) -> DataFrame:
    """Return the disjoint time intervals, each within one `slot`, in which a host's records are followed by `next_id`.

    The slot length equals the maximum delay, so only a fault's first and last arrival in each slot matter. The fault
    follows all records in that slot before its last arrival, and all records in the previous slot that are at most
    `slot_micros` before its first arrival.
    """
    slot_bounds = arrivals.groupBy("host", col("id").alias("next_id"), "slot").agg(
        F.min("at").alias("first"), F.max("at").alias("last")
    )
    previous_arrival = lag("last").over(
        Window.partitionBy("host", "next_id").orderBy("slot")
    )
    intervals_expr = f"stack(2, slot, slot, last, slot - {slot_micros}, greatest(first - {slot_micros}, earlier), slot) AS (slot, since, until)"
    return slot_bounds.withColumn("earlier", previous_arrival).selectExpr(
        "host", "next_id", intervals_expr
    )


def _pairs(leads: DataFrame, intervals: DataFrame) -> DataFrame:
    """Count the followed records and their hosts for each (lead, next) fault pair.

    A lead's arrivals are collected into one row per host, slot and partition to limit join fan-out from crash loops.
    """
    arrivals = leads.groupBy(
        "host", "slot", col("id").alias("lead_id"), spark_partition_id().alias("part")
    ).agg(collect_list(struct("at", "records")).alias("arrivals"))
    count_in_interval = "aggregate(arrivals, 0L, (total, one) -> total + IF(one.at >= since AND one.at < until, one.records, 0))"
    return (
        Lookup(intervals, ["host", "slot"])
        .join(arrivals)
        .where("lead_id != next_id")
        .groupBy("lead_id", "next_id", "host")
        .agg(expr(f"sum({count_in_interval}) AS followed"))
        .groupBy("lead_id", "next_id")
        .agg(
            F.sum("followed").alias("followed_records"),
            expr("count_if(followed > 0) AS hosts"),
        )
    )


def _count_followed_records(arrivals: DataFrame, intervals: DataFrame) -> DataFrame:
    """Count the records of other faults that each `next_id` follows, using running totals at interval endpoints.

    `line` identifies the running total: null for the whole host, otherwise a fault id. Subtracting the fault's total
    from the host's excludes the fault's own records.
    """
    stack_template = "stack(2, bigint(NULL), 1, {}, -1) AS (line, sign)"
    endpoints = intervals.selectExpr(
        "host",
        "next_id",
        "stack(2, since, -1, until, 1) AS (at, side)",
        "0L AS records",
    )
    events = endpoints.selectExpr("*", stack_template.format("next_id")).unionByName(
        arrivals.selectExpr("host", "at", "records", stack_template.format("id")),
        allowMissingColumns=True,
    )
    endpoint_totals = running_totals(
        events, ["host", "line"], ["at", "records"], ["records"]
    ).where("records = 0")
    return endpoint_totals.groupBy("next_id").agg(
        expr("sum(sign * side * records_so_far) AS all_followed")
    )
