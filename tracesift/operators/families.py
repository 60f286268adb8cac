"""Group stack traces that differ in a single frame into families, using connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, least

from tracesift.functions.keys import fingerprint
from tracesift.operators.lookups import Lookup
from tracesift.operators.signatures import has_trace
from tracesift.schema import TRACE_FIELDS
from tracesift.session import materialize


def group_into_families(records: DataFrame) -> DataFrame:
    """Return one row per distinct trace, with its family's id and size. A trace's id is its minimum `record_id`.

    Two traces share an edge if they have the same exception line and differ in exactly one frame. A family is a
    connected component of this graph, identified by its minimum trace id.
    """
    traces = materialize(
        records.where(has_trace())
        .groupBy(
            *(
                fingerprint([field], salt).alias(field)
                for salt, field in enumerate(TRACE_FIELDS)
            )
        )
        .agg(F.min("record_id").alias("trace_id"), count("*").alias("records"))
    )
    roots = find_connected_components(_build_trace_edges(traces)).withColumnRenamed(
        "node", "trace_id"
    )
    family_id = coalesce("root", "trace_id").alias("family_id")
    members = materialize(
        traces.join(roots, "trace_id", "left").select("trace_id", "records", family_id)
    )
    family_sizes = members.groupBy("family_id").agg(
        count("*").alias("family_traces"), F.sum("records").alias("family_records")
    )
    return Lookup(family_sizes, ["family_id"]).join(members)


def _build_trace_edges(traces: DataFrame) -> DataFrame:
    """Build edges between traces that match when one frame is masked.

    An edge from each trace to its group's minimum id gives the same connectivity as all pairwise edges. A trace's key
    is the XOR of its field fingerprints, so XORing it with a frame's fingerprint masks that frame.
    """
    key_exprs = [
        " ^ ".join(f"{field}.{half}" for field in TRACE_FIELDS) + f" AS {half}"
        for half in ("high", "low")
    ]
    frames = traces.selectExpr(
        "trace_id",
        *key_exprs,
        f"explode(array({', '.join(TRACE_FIELDS[1:])})) AS frame",
    )
    masked = frames.selectExpr(
        "trace_id", "struct(high ^ frame.high AS high, low ^ frame.low AS low) AS rest"
    )
    groups = masked.groupBy("rest").agg(
        F.min("trace_id").alias("low"), count("*").alias("traces")
    )
    matched = Lookup(groups.where("traces > 1").drop("traces"), ["rest"]).join(masked)
    return matched.where("trace_id > low").selectExpr("trace_id AS high", "low")


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to the `root` (minimum id) of its component, given edges from a `high` id to a `low` id.

    Roots themselves have no row. This alternates the large-star and small-star steps of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014). The edge count never increases, and the number of iterations is
    logarithmic in the path length.
    """
    while True:
        edges = materialize(edges.distinct())
        adjacency = edges.selectExpr("stack(2, high, low, low, high) AS (node, other)")
        min_id = least("node", F.min("other")).alias("lowest")
        # Converged when each component is a star: every non-root node has exactly one edge, to a lower id.
        internal_nodes = (
            adjacency.groupBy("node")
            .agg(min_id, count("*").alias("degree"))
            .where("lowest < node AND degree > 1")
        )
        internal_nodes = Lookup(
            internal_nodes.selectExpr("node AS low", "lowest"), ["low"]
        )
        if internal_nodes.is_empty:
            return edges.selectExpr("high AS node", "low AS root")
        edges = _small_star(
            internal_nodes.join(edges, "left").selectExpr(
                "high", "coalesce(lowest, low) AS low"
            )
        )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower-id neighbours to the minimum id among them."""
    min_neighbours = Lookup(
        edges.groupBy("high").agg(F.min("low").alias("lowest")), ["high"]
    )
    return min_neighbours.join(edges).selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    )
