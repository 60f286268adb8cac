"""Archive-wide statistics computed from compact sketches, so that very few signatures are shuffled."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
)

from tracesift.functions.keys import fingerprint, hash_bucket
from tracesift.functions.times import DAY, HOUR, window_start
from tracesift.schema import SIGNATURE_FIELDS
from tracesift.session import materialize_with_metric

# A HyperLogLog sketch with 2^14 registers takes 16 KB and has a standard error under 1%.
SKETCH_BITS = 14

# With this many counters per possible heavy hitter, at most 2% of the other signatures collide with one.
COUNTERS_PER_HEAVY_HITTER = 50


def distinct_signatures_by_period(records: DataFrame) -> DataFrame:
    """Count records and estimate distinct signatures per hour, per day and overall by merging hourly sketches."""
    hour = col("hour_start")
    hourly = records.groupBy(window_start("arrived_at", HOUR).alias("hour_start")).agg(
        count("*").alias("records"),
        hll_sketch_agg(fingerprint(SIGNATURE_FIELDS)["high"], SKETCH_BITS).alias(
            "sketch"
        ),
    )
    starts = {"hour": hour, "day": window_start(hour, DAY)}
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in starts.items()
    ]
    aggregates = [
        coalesce(F.sum("records"), lit(0)).alias("records"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_signatures"),
    ]
    by_period = (
        hourly.select("*", inline(array(*periods)))
        .groupBy("grain", "period_start")
        .agg(*aggregates)
    )
    return by_period.unionByName(
        hourly.agg(lit("all").alias("grain"), *aggregates), allowMissingColumns=True
    )


def find_heavy_hitters(records: DataFrame, denominator: int = 500) -> DataFrame:
    """Return the signatures that make up at least 1/`denominator` of the records, with their counts and the total.

    The first pass hashes signatures into a fixed number of counters. A heavy hitter's counter reaches the threshold
    regardless of row order, so the second pass only needs to count the signatures that hash to such counters (Fang
    et al., "Computing Iceberg Queries Efficiently", 1998).
    """
    hashed = records.select(
        hash_bucket(COUNTERS_PER_HEAVY_HITTER * denominator, *SIGNATURE_FIELDS).alias(
            "counter"
        ),
        *SIGNATURE_FIELDS
    )
    counters, total = materialize_with_metric(
        hashed.groupBy("counter").count(), F.sum("count")
    )
    total_records = lit(total).cast("bigint")
    is_heavy = col("count") * denominator >= total_records
    # Safe to broadcast: at most `denominator` counters can reach the threshold.
    heavy_counters = broadcast(counters.where(is_heavy).select("counter"))
    return (
        hashed.join(heavy_counters, "counter", "left_semi")
        .groupBy(*SIGNATURE_FIELDS)
        .count()
        .where(is_heavy)
        .select(
            *SIGNATURE_FIELDS,
            col("count").alias("estimated_records"),
            total_records.alias("total_records")
        )
    )
