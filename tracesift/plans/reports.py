"""Reports over the log archive and signature store, for tuning the jobs and finding faults the digest would miss."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tracesift.operators import faults, sketches, tuning
from tracesift.operators.backlog import DIGEST, mark_history
from tracesift.operators.cascades import find_cascades
from tracesift.operators.console import parse_console_records
from tracesift.operators.families import group_into_families
from tracesift.operators.features import fit_tfidf
from tracesift.operators.neighbours import find_nearest_known
from tracesift.operators.signatures import has_trace, is_frequent
from tracesift.operators.templates import extract_message_templates
from tracesift.sources.inputs import read_input

THRESHOLDS = (2, 3, 5, 10, 20, 50, 100)
BATCH_SECONDS = (2, 30, 120, 300, 3600)


def log_reduction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per hour, how much aggregation reduces log volume and how many records frequent signatures cover."""
    return tuning.reduction_by_hour(read_input(spark, data_dir, "log_records"))


def frequent_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the digest size for frequency thresholds from 2 to 100 repeats."""
    return tuning.sweep_thresholds(
        read_input(spark, data_dir, "signature_rows"), THRESHOLDS
    )


def batch_interval_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count signature rows and alerts for batch intervals from two seconds to one hour."""
    return tuning.sweep_batch_lengths(
        read_input(spark, data_dir, "log_records"), BATCH_SECONDS
    )


def stack_depth_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the signature count varies with the number of stack fields in the key."""
    return tuning.sweep_stack_depths(read_input(spark, data_dir, "log_records"))


def slow_burn_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recurring signatures that are never frequent within a single batch."""
    return faults.find_slow_burn_signatures(
        read_input(spark, data_dir, "signature_rows")
    )


def cross_thread_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find faults that are frequent in a batch but appear rare because they are spread across threads."""
    return faults.find_cross_thread_faults(read_input(spark, data_dir, "log_records"))


def traceless_floods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find floods of messages without a stack trace, which are never classified as frequent."""
    return faults.find_floods_without_trace(read_input(spark, data_dir, "log_records"))


def top_signatures_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent signatures in each hour."""
    return faults.top_signatures_by_hour(read_input(spark, data_dir, "log_records"))


def alert_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each frequent signature's hosts, message variants and time span, which its single sample omits."""
    return faults.summarize_frequent_signatures(
        read_input(spark, data_dir, "log_records")
    )


def exception_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exceptions that are frequent in a batch and far above their rate over the preceding hour."""
    return faults.detect_spikes(read_input(spark, data_dir, "log_records"))


def fault_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find faults that tend to follow another on the same host within 120 seconds, suggesting a single incident."""
    return find_cascades(read_input(spark, data_dir, "log_records"))


def error_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often, where and when each error code in the console logs was raised, and with which exception."""
    return faults.summarize_by_error_code(
        parse_console_records(read_input(spark, data_dir, "console_lines"))
    )


def message_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each fault's message templates, with wildcards for variable parts such as ids and names."""
    return extract_message_templates(read_input(spark, data_dir, "log_records"))


def trace_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group traces that differ in single frames, since exact matching splits one fault into many rare signatures."""
    return group_into_families(read_input(spark, data_dir, "log_records"))


def approx_distinct_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct signatures per hour, per day and across the whole archive."""
    return sketches.distinct_signatures_by_period(
        read_input(spark, data_dir, "log_records")
    )


def approx_heavy_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: signatures that make up at least 0.2% of the archived records with a stack trace."""
    return sketches.find_heavy_hitters(
        read_input(spark, data_dir, "log_records").where(has_trace())
    )


def approx_nearest_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each pending rare signature to a very similar historical one, to distinguish known faults from new ones."""
    signatures = read_input(spark, data_dir, "signature_rows", spread=True)
    with_history_flag = mark_history(
        signatures, read_input(spark, data_dir, "detector_ledger"), DIGEST
    )
    vectors, _ = fit_tfidf(with_history_flag, ["row_id", "number", "is_history"])
    matches = find_nearest_known(
        vectors.where(col("is_history") | ~is_frequent()), "row_id", col("is_history")
    )
    return matches.withColumnRenamed("known_id", "known_row_id")
