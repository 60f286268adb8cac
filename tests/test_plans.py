"""Tests for physical plan structure: scans, shuffles, and Python execution outside the JVM."""

import re

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from tests.compare import assert_rows_equal
from tests.made_up import create_input_df, make_record
from tracesift.jobs.catalog import compute_daily_changes
from tracesift.operators.arrivals import get_latest_records
from tracesift.operators.lookups import Lookup
from tracesift.operators.ranking import (
    running_totals,
    assign_range_slices,
    top_n_per_group,
)
from tracesift.plans import reports, scoring
from tracesift.session import overridden
from tracesift.sources.inputs import read_input


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    """Return a function that runs a query and returns its final physical plan."""

    def explain(query) -> str:
        with overridden(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            result_df = query(spark, awkward_dir)
            result_df.collect()
            result_df.explain()
        return capsys.readouterr().out.split("\n+- == Initial Plan ==")[0]

    return explain


def largest_partition_fraction(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which 90% of rows have a null key."""
    return spark.range(0, 20_000, 1, 40).selectExpr(
        "IF(id % 10 = 0, id % 70, NULL) AS key", "id", "1 AS one"
    )


def test_scoring_does_not_shuffle(plan_of):
    plan = plan_of(scoring.assign_to_centres)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_catalog_uses_single_scan_without_python_udfs(plan_of):
    plan = plan_of(
        lambda spark, data_dir: compute_daily_changes(
            read_input(spark, data_dir, "log_records")
        )
    )
    assert plan.count("FileScan") == 1 and "Python" not in plan


def test_top_n_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(
        "WindowGroupLimit.*Partial", plan_of(reports.top_signatures_per_hour)
    )


def test_large_lookup_join_splits_hot_key(skewed, large_data_plans):
    joined_df = Lookup(skewed.groupBy("key").count(), ["key"]).join(skewed)
    assert joined_df.where("key IS NULL AND count = 18000").count() == 18_000
    assert largest_partition_fraction(joined_df) < 0.35


def test_running_totals_split_hot_key(skewed, large_data_plans):
    assert largest_partition_fraction(assign_range_slices(skewed, ["key", "id"])) < 0.2
    totals_df = running_totals(skewed, ["key"], ["id"], ["one"]).where("key IS NULL")
    assert (
        totals_df.where("one_so_far = id - id div 10 AND one_in_group = 18000").count()
        == 18_000
    )


@pytest.mark.parametrize("count", [5, 1500])
def test_top_n_per_group_handles_small_and_large_limits(
    skewed, large_data_plans, count
):
    top_df = top_n_per_group(skewed, ["key"], [desc("id")], count).where("key IS NULL")
    ids = [row_id for row_id in reversed(range(20_000)) if row_id % 10]
    assert_rows_equal(top_df.select("place", "id"), enumerate(ids[:count], 1))


def test_preview_cutoff_does_not_drop_latest_records(spark):
    rows = [make_record(record_id, record_id % 7) for record_id in range(400)] * 2
    expected = sorted(
        ((row["arrived_at"], row["record_id"]) for row in rows), reverse=True
    )[:125]
    preview_df = get_latest_records(
        create_input_df(spark, "log_records", rows), 125
    ).select("place", "arrived_at", "record_id")
    assert_rows_equal(
        preview_df, [(rank, *row) for rank, row in enumerate(expected, 1)]
    )
