"""Assign vectors to their nearest cluster centre and update each centre to the mean of its vectors.

A `Centres` instance can hold multiple independent models, keyed by the string column `model`. A vector is compared
only with the centres of its own model. Rows without that column belong to a single default model.

The number of centres can grow with the data, so their size is checked each time they are built. Small sets are
broadcast to avoid shuffling the vectors. Larger sets remain a DataFrame and are matched to the vectors in a shuffle.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    collect_list,
    concat,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tracesift.defaults import NUM_BUCKETS, DECIMALS
from tracesift.functions.centre_set import JOINED, SQUARED_ERROR, UNCHANGED, CentroidSet
from tracesift.functions.evaluation import evaluate_once
from tracesift.functions.keys import fingerprint, hash_bucket
from tracesift.functions.sparse import SparseVectors, group_indices_by_key
from tracesift.operators.features import explode_entries, similarity_sort_key
from tracesift.operators.lookups import Lookup
from tracesift.session import (
    BROADCAST_CENTROID_WEIGHTS,
    TASK_ROWS,
    materialize,
    materialize_with_metric,
)

MODEL_COL = "model"
DEFAULT_MODEL = "all"
CLUSTER_KEY = (MODEL_COL, "cluster_id")
MATCH_SCHEMA = "cluster_id bigint, distance double, skipped_distance double"
TOTALS_SCHEMA = "model string, cluster_id bigint, bucket_no int, total double"
# Minimum number of centres in a model at which sorting the points pays off for a single search.
SORT_THRESHOLD_CENTRES = 10_000
# Points are assigned to tiles in consecutive runs to preserve locality. Run length is the tile weight limit divided by this.
WEIGHTS_PER_RUN_POINT = 512


def model_column(df: DataFrame) -> Column:
    return (col(MODEL_COL) if MODEL_COL in df.columns else lit(DEFAULT_MODEL)).alias(
        MODEL_COL
    )


def _copies_column(points: DataFrame) -> Column:
    return (
        (col("copies") if "copies" in points.columns else lit(1))
        .cast("double")
        .alias("copies")
    )


def sort_by_similarity(
    points: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Sort points by model and text similarity, so that each batch is compared with few centres."""
    sort_keys = (MODEL_COL, "wording", xxhash64("weights"))
    keyed = points.withColumn("wording", similarity_sort_key())
    partitioned = (
        keyed.repartitionByRange(*sort_keys)
        if num_partitions is None
        else keyed.repartitionByRange(num_partitions, *sort_keys)
    )
    return partitioned.sortWithinPartitions(*sort_keys[:2]).drop("wording")


class Centres(ABC):
    """The cluster centres of one or more models."""

    @staticmethod
    def of(entries: DataFrame, most_rows: float = math.inf) -> Centres:
        """Build centres from rows of `cluster_id`, `bucket_no` and `weight`, and optionally `model` and `members`.

        `most_rows` is a known upper bound on the row count. If it is within the broadcast limit, counting is skipped.
        """
        members = col("members") if "members" in entries.columns else lit(0)
        entries = entries.select(
            model_column(entries),
            "cluster_id",
            members.cast("bigint").alias("members"),
            "bucket_no",
            "weight",
        )
        table = _collect_if_small(entries, most_rows, _collect_weights)
        if isinstance(table, DataFrame):
            return ShuffledCentres(table)
        models = {
            model: CentroidSet.from_entries(table.take(indices))
            for model, indices in group_indices_by_key(table[MODEL_COL])
        }
        return BroadcastCentres(entries.sparkSession, models)

    @abstractmethod
    def entries(self) -> DataFrame:
        """Return rows of `model`, `cluster_id`, `members`, `bucket_no` and `weight`, at least one per centre."""

    @property
    @abstractmethod
    def settled(self) -> bool:
        """Whether every model has converged."""

    @property
    @abstractmethod
    def are_many(self) -> bool:
        """Whether there are enough centres that searching them costs more than sorting the points."""

    @abstractmethod
    def measure(self, points: DataFrame, skipped_id: Column) -> DataFrame:
        """Add the nearest `cluster_id` other than `skipped_id`, and the unrounded squared distances to both centres.

        Points whose model has no centres are dropped.
        """

    @abstractmethod
    def sum_nearest(self, points: DataFrame, *, for_all: bool = False) -> DataFrame:
        """Compute `sum_clusters` over the points nearest to each centre, for models that have not converged.

        With `for_all`, every point contributes to every model.
        """

    @abstractmethod
    def move(
        self,
        totals: DataFrame,
        tolerance: float | None = None,
        *,
        keep_members: bool = False,
    ) -> Centres:
        """Update each centre to the mean of its points, as aggregated in `totals`. Centres without points are unchanged.

        With `keep_members`, the mean includes a centre's existing members. A model converges when none of its centres
        moves by more than `tolerance`. It is then frozen, so its result doesn't depend on the other models.
        """

    def assign(self, points: DataFrame) -> DataFrame:
        """Add each point's nearest `cluster_id` and its rounded `square_distance`. Ties are broken by lowest id."""
        distances = self.measure(points, lit(None)).withColumn(
            "square_distance", F.round("distance", DECIMALS)
        )
        return distances.drop("distance", "skipped_distance")

    def score(self, points: DataFrame) -> DataFrame:
        """Return the result of `assign` without the vector columns, materialized for reuse."""
        return materialize(self.assign(points).drop("buckets", "weights"))

    def score_distinct(self, points: DataFrame) -> DataFrame:
        """Like `score`, but deduplicate vectors before computing distances. Faster when there are many centres."""
        keyed = points.withColumns(
            {
                MODEL_COL: model_column(points),
                "vector": fingerprint(["buckets", "weights"]),
            }
        )
        deduplicated = keyed.select(
            MODEL_COL, "vector", "buckets", "weights"
        ).distinct()
        scores = self.assign(
            sort_by_similarity(deduplicated) if self.are_many else deduplicated
        ).drop("buckets", "weights")
        return materialize(
            Lookup(scores, [MODEL_COL, "vector"])
            .join(keyed.drop("buckets", "weights"))
            .drop("vector")
        )

    def clusters(self) -> DataFrame:
        """Return one row of `model` and `cluster_id` per centre."""
        return self.entries().select(*CLUSTER_KEY).distinct()


def sum_clusters(assigned: DataFrame, error: Column) -> DataFrame:
    """Sum point weights into a `total` per cluster and bucket, including the `JOINED` and `SQUARED_ERROR` statistics.

    Points are weighted by the `copies` column if it is present.
    """
    with_stats = assigned.select(
        model_column(assigned),
        "cluster_id",
        _copies_column(assigned),
        concat("buckets", lit([JOINED, SQUARED_ERROR])).alias("buckets"),
        concat("weights", array(lit(1.0), error)).alias("weights"),
    )
    entries = explode_entries(with_stats, [*CLUSTER_KEY, "copies"])
    return entries.groupBy(*CLUSTER_KEY, "bucket_no").agg(
        expr("sum(weight * copies) AS total")
    )


def cluster_stat(bucket: int) -> Column:
    """Return a window expression that copies a cluster statistic to each of the cluster's `sum_clusters` rows.

    The window is bounded because a cluster has at most one row per bucket.
    """
    return F.sum(when(col("bucket_no") == bucket, col("total")).otherwise(0)).over(
        Window.partitionBy(*CLUSTER_KEY)
    )


def compute_mean_centres(assigned: DataFrame) -> Centres:
    """Compute the mean vector of the points assigned to each `cluster_id`."""
    totals = sum_clusters(assigned, lit(0.0)).withColumn(
        "members", cluster_stat(JOINED)
    )
    return Centres.of(
        totals.withColumn("weight", expr("total / members")).where("bucket_no >= 0")
    )


def pack_entries(entries: DataFrame, value: str) -> DataFrame:
    """Collect `bucket_no` and `value` into arrays, one row per cluster, so other columns are transferred only once."""
    group_cols = entries.drop("bucket_no", value).columns
    sorted_entries = sort_array(collect_list(struct("bucket_no", value))).alias(
        "listed"
    )
    clusters = (
        entries.repartition(*CLUSTER_KEY).groupBy(*group_cols).agg(sorted_entries)
    )
    return clusters.select(*group_cols, "listed.bucket_no", f"listed.{value}")


def unpack_entries(packed: pa.Table, value: str) -> pa.Table:
    """Explode the output of `pack_entries` back into one row per entry."""
    parent_rows = packed.drop_columns(["bucket_no", value]).take(
        pc.list_parent_indices(packed["bucket_no"])
    )
    buckets = pc.list_flatten(packed["bucket_no"])
    values = pc.list_flatten(packed[value])
    return parent_rows.append_column("bucket_no", buckets).append_column(value, values)


def _collect_if_small(
    entries: DataFrame,
    most_rows: float,
    collect_fn: Callable[[DataFrame, float], pa.Table],
) -> pa.Table | DataFrame:
    """Collect the entries if they are small enough to broadcast; otherwise return a materialized DataFrame.

    `collect_fn` receives the entries and an upper bound on their row count.
    """
    limit = BROADCAST_CENTROID_WEIGHTS.of(entries.sparkSession)
    if most_rows > limit:
        entries, most_rows = materialize_with_metric(entries, count("*"))
    return collect_fn(entries, most_rows) if most_rows <= limit else entries


def _collect_weights(entries: DataFrame, most_rows: float) -> pa.Table:
    if most_rows <= TASK_ROWS.of(entries.sparkSession):
        return entries.toArrow()
    return unpack_entries(pack_entries(entries, "weight").toArrow(), "weight")


class _TaskCentreCache:
    """Per-task cache of broadcast centres by model, so each set's search index is reused across batches."""

    def __init__(self, broadcast: Broadcast):
        self._shared = broadcast
        self._sets: dict[str, CentroidSet] = {}

    def __contains__(self, name: str) -> bool:
        return name in self._shared.value

    def __getitem__(self, name: str) -> CentroidSet:
        return self._sets.setdefault(
            name, CentroidSet.from_arrays(self._shared.value[name])
        )


class BroadcastCentres(Centres):
    """Centres small enough to broadcast. Scoring needs no shuffle, and an update shuffles only partial sums."""

    def __init__(
        self,
        spark: SparkSession,
        models: dict[str, CentroidSet],
        unconverged: frozenset[str] | None = None,
    ):
        self._spark = spark
        self.models = models
        self._moving = frozenset(models) if unconverged is None else unconverged

    @property
    def settled(self) -> bool:
        return not self._moving

    @property
    def are_many(self) -> bool:
        return any(
            len(model.ids) >= SORT_THRESHOLD_CENTRES for model in self.models.values()
        )

    @cached_property
    def _shared(self) -> Broadcast:
        return self._spark.sparkContext.broadcast(
            {name: model.to_arrays() for name, model in self.models.items()}
        )

    def for_tasks(self) -> _TaskCentreCache:
        """Return a cache of the centres by model, for use in executor-side functions."""
        return _TaskCentreCache(self._shared)

    def entries(self) -> DataFrame:
        columns = {
            MODEL_COL: pa.string(),
            "cluster_id": pa.int64(),
            "members": pa.int64(),
        }
        schema = pa.schema(
            {
                **columns,
                "buckets": pa.list_(pa.int32()),
                "weights": pa.list_(pa.float64()),
            }
        )
        batches = [
            pa.record_batch(
                [
                    [name] * len(model.ids),
                    model.ids,
                    model.members,
                    *model.vectors.to_arrow(),
                ],
                schema,
            )
            for name, model in self.models.items()
        ]
        vectors = (
            pa.Table.from_batches(batches).combine_chunks()
            if batches
            else schema.empty_table()
        )
        return centre_entries(self._spark.createDataFrame(vectors), list(columns))

    def measure(self, points: DataFrame, skipped_id: Column) -> DataFrame:
        centre_cache = self.for_tasks()

        @arrow_udf(MATCH_SCHEMA)
        def find_nearest(
            models: pa.Array,
            buckets: pa.Array,
            weights: pa.Array,
            skipped_ids: pa.Array,
        ) -> pa.Array:
            vectors = SparseVectors.from_arrow(buckets, weights)
            ids, distances, skipped_distances = (
                np.zeros(len(vectors), dtype) for dtype in (np.int64, float, float)
            )
            unmatched = np.ones(len(vectors), bool)
            for name, indices in group_indices_by_key(models):
                if name in centre_cache:
                    matches = centre_cache[name].match(
                        vectors.take(indices), skipped_ids.take(indices)
                    )
                    ids[indices], distances[indices], skipped_distances[indices] = (
                        matches
                    )
                    unmatched[indices] = False
            columns = [pa.array(ids, mask=unmatched), distances, skipped_distances]
            return pa.StructArray.from_arrays(
                columns, ["cluster_id", "distance", "skipped_distance"]
            )

        nearest = evaluate_once(
            find_nearest(
                model_column(points), "buckets", "weights", skipped_id.cast("bigint")
            )
        )
        return (
            points.withColumn("match", nearest)
            .select(*points.columns, "match.*")
            .where("cluster_id IS NOT NULL")
        )

    def sum_nearest(self, points: DataFrame, *, for_all: bool = False) -> DataFrame:
        centre_cache = self.for_tasks()
        unconverged = self._moving

        def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = SparseVectors.from_arrow(batch["buckets"], batch["weights"])
                copies = batch["copies"].to_numpy()
                for name, indices in group_indices_by_key(batch[MODEL_COL]):
                    model_vectors = (
                        vectors
                        if len(indices) == len(vectors)
                        else vectors.take(indices)
                    )
                    for model in unconverged if for_all else unconverged & {name}:
                        sums = centre_cache[model].sum_nearest(
                            model_vectors, copies[indices]
                        )
                        yield pa.record_batch(
                            {MODEL_COL: pa.repeat(model, len(sums["total"])), **sums}
                        )

        vectors = points.select(
            model_column(points), _copies_column(points), "buckets", "weights"
        )
        partial_sums = vectors.mapInArrow(sum_batches, TOTALS_SCHEMA)
        return partial_sums.groupBy(*CLUSTER_KEY, "bucket_no").agg(
            expr("sum(total) AS total")
        )

    def move(
        self,
        totals: DataFrame,
        tolerance: float | None = None,
        *,
        keep_members: bool = False,
    ) -> Centres:
        num_weights = sum(len(model.vectors.weights) for model in self.models.values())

        def collect_totals(sums: DataFrame, most_rows: float) -> pa.Table:
            if keep_members or min(num_weights, most_rows) <= TASK_ROWS.of(self._spark):
                return sums.toArrow()
            return unpack_entries(
                self._without_unmoved(pack_entries(sums, "total")).toArrow(), "total"
            )

        table = _collect_if_small(
            totals,
            (NUM_BUCKETS + 2) * sum(len(model.ids) for model in self.models.values()),
            collect_totals,
        )
        if isinstance(table, DataFrame):
            unconverged = self._spark.createDataFrame(
                pa.table({MODEL_COL: pa.array(self._moving, pa.string())})
            )
            shuffled_centres = ShuffledCentres(
                materialize(self.entries()), Lookup(unconverged, [MODEL_COL])
            )
            return shuffled_centres.move(table, tolerance, keep_members=keep_members)

        models, shifts = dict(self.models), {}
        for name, indices in group_indices_by_key(table[MODEL_COL]):
            models[name], shifts[name] = models[name].moved(
                table.take(indices), keep_members
            )
        unconverged = (
            self._moving
            if tolerance is None
            else frozenset(name for name in shifts if shifts[name] > tolerance)
        )
        return BroadcastCentres(self._spark, models, unconverged)

    def _without_unmoved(self, packed: DataFrame) -> DataFrame:
        """Replace the packed totals of each centre that would not move with a single `UNCHANGED` entry.

        This applies to most centres after a few iterations.
        """
        centre_cache = self.for_tasks()

        @arrow_udf("double")
        def count_members_if_unchanged(
            models: pa.Array, ids: pa.Array, buckets: pa.Array, totals: pa.Array
        ) -> pa.Array:
            vectors = SparseVectors.from_arrow(buckets, totals)
            is_unchanged = np.zeros(len(ids), bool)
            member_counts = np.bincount(
                vectors.owners(),
                vectors.weights * (vectors.buckets == JOINED),
                len(ids),
            )
            sums = vectors.where(vectors.buckets >= 0)
            for name, indices in group_indices_by_key(models):
                is_unchanged[indices] = centre_cache[name].is_mean(
                    ids.to_numpy()[indices], sums.take(indices), member_counts[indices]
                )
            return pa.array(member_counts, mask=~is_unchanged)

        return packed.withColumn(
            "stayed",
            evaluate_once(
                count_members_if_unchanged(*CLUSTER_KEY, "bucket_no", "total")
            ),
        ).selectExpr(
            *CLUSTER_KEY,
            f"IF(stayed IS NULL, bucket_no, array({UNCHANGED})) AS bucket_no",
            "IF(stayed IS NULL, total, array(stayed)) AS total",
        )


class ShuffledCentres(Centres):
    """Centres too large to broadcast.

    A model's centres are hash-partitioned into blocks and its points into tiles, both of bounded size. Each
    (tile, block) pair produces one candidate centre per point, and the nearest candidate is selected.
    """

    def __init__(self, entries: DataFrame, unconverged: Lookup | None = None):
        self._entries = entries
        self._moving = unconverged

    @property
    def settled(self) -> bool:
        return self._moving is not None and self._moving.is_empty

    @property
    def are_many(self) -> bool:
        return True

    def entries(self) -> DataFrame:
        return self._entries

    def measure(self, points: DataFrame, skipped_id: Column) -> DataFrame:
        indexed_points = materialize(
            points.withColumn("point_no", monotonically_increasing_id())
        )
        vectors = indexed_points.select(
            model_column(points),
            "point_no",
            "buckets",
            "weights",
            skipped_id.cast("bigint").alias("skipped"),
        )
        grid = self._grid(vectors)
        run_length = math.ceil(
            BROADCAST_CENTROID_WEIGHTS.of(points.sparkSession) / WEIGHTS_PER_RUN_POINT
        )
        tiles = (
            grid.join(vectors)
            .withColumn("run", expr(f"point_no div {run_length}"))
            .withColumn("tile", hash_bucket(col("tiles"), "run"))
            .withColumn("block", expr("explode(sequence(0, blocks - 1))"))
            .drop("tiles", "blocks", "run")
        )
        blocks = (
            grid.join(pack_entries(self._entries, "weight"))
            .withColumn("block", hash_bucket(col("blocks"), "cluster_id"))
            .withColumn("tile", expr("explode(sequence(0, tiles - 1))"))
            .drop("tiles", "blocks")
        )

        def find_nearest(tile: pa.Table, block: pa.Table) -> pa.Table:
            output_cols = ["point_no", "cluster_id", "distance", "skipped_distance"]
            if not tile.num_rows or not block.num_rows:
                return pa.table(
                    [np.int64([]), np.int64([]), np.float64([]), np.float64([])],
                    output_cols,
                )
            tile = tile.sort_by("point_no")
            tile_vectors = SparseVectors.from_arrow(tile["buckets"], tile["weights"])
            block_centres = CentroidSet.from_entries(unpack_entries(block, "weight"))
            return pa.table(
                [tile["point_no"], *block_centres.match(tile_vectors, tile["skipped"])],
                output_cols,
            )

        cogroup_key = (MODEL_COL, "tile", "block")
        best_match = F.min(
            struct(F.round("distance", DECIMALS), "cluster_id", "distance")
        )
        nearest = (
            tiles.groupBy(*cogroup_key)
            .cogroup(blocks.groupBy(*cogroup_key))
            .applyInArrow(find_nearest, f"point_no bigint, {MATCH_SCHEMA}")
            .groupBy("point_no")
            .agg(
                best_match.alias("best"),
                F.min("skipped_distance").alias("skipped_distance"),
            )
            .select("point_no", "best.cluster_id", "best.distance", "skipped_distance")
        )
        return indexed_points.join(nearest, "point_no").drop("point_no")

    def _grid(self, vectors: DataFrame) -> Lookup:
        """Compute the number of `tiles` and `blocks` per model needed to keep each within the size limit."""
        limit = BROADCAST_CENTROID_WEIGHTS.of(vectors.sparkSession)
        tile_counts = vectors.groupBy(MODEL_COL).agg(
            ceil(F.sum(size("buckets") + 1) / limit).alias("tiles")
        )
        block_counts = self._entries.groupBy(MODEL_COL).agg(
            ceil(count("*") / limit).alias("blocks")
        )
        return Lookup(tile_counts.join(block_counts, MODEL_COL), [MODEL_COL])

    def sum_nearest(self, points: DataFrame, *, for_all: bool = False) -> DataFrame:
        if for_all:
            points = points.drop(MODEL_COL).crossJoin(
                F.broadcast(self._entries.select(MODEL_COL).distinct())
            )
        points = self._of_moving_models(
            points.withColumn(MODEL_COL, model_column(points))
        )
        return sum_clusters(self.measure(points, lit(None)), col("distance"))

    def _of_moving_models(self, df: DataFrame) -> DataFrame:
        return df if self._moving is None else self._moving.join(df, "left_semi")

    def move(
        self,
        totals: DataFrame,
        tolerance: float | None = None,
        *,
        keep_members: bool = False,
    ) -> Centres:
        cluster_window = Window.partitionBy(*CLUSTER_KEY)
        existing_members = (
            F.max("members").over(cluster_window) if keep_members else lit(0)
        )
        updated = materialize(
            totals.join(
                self._of_moving_models(self._entries),
                [*CLUSTER_KEY, "bucket_no"],
                "full",
            )
            .fillna(0, ["total", "weight"])
            .withColumn("joined", cluster_stat(JOINED))
            .withColumn("members", (col("joined") + existing_members).cast("bigint"))
            .withColumn(
                "moved",
                expr(
                    "IF(joined = 0, weight, weight * (1 - joined / members) + total / members)"
                ),
            )
            .withColumn("last_bucket", F.max("bucket_no").over(cluster_window))
        )
        # Keep one bucket even if its weight is 0, so that a centre at the origin still has a row.
        entries = updated.where(
            "bucket_no = last_bucket OR (bucket_no >= 0 AND moved != 0)"
        )
        entries = entries.selectExpr(
            *CLUSTER_KEY, "members", "bucket_no", "moved AS weight"
        )
        if self._moving is not None:
            entries = materialize(
                entries.unionByName(self._moving.join(self._entries, "left_anti"))
            )
        return ShuffledCentres(
            entries,
            (
                self._moving
                if tolerance is None
                else _get_unconverged_models(updated, tolerance)
            ),
        )


def _get_unconverged_models(updated: DataFrame, tolerance: float) -> Lookup:
    shift = expr("sqrt(sum(power(moved - weight, 2))) AS shift")
    clusters = updated.where("bucket_no >= 0").groupBy(*CLUSTER_KEY).agg(shift)
    return Lookup(
        clusters.where(col("shift") > tolerance).select(MODEL_COL).distinct(),
        [MODEL_COL],
    )


def centre_entries(vectors: DataFrame, keep_cols: list[str]) -> DataFrame:
    """Explode vectors into `bucket_no` and `weight` rows. Bucket 0 is always included so zero vectors are not dropped."""
    padded = vectors.selectExpr(
        *keep_cols,
        "IF(get(buckets, 0) <=> 0, buckets, array_prepend(buckets, 0)) AS buckets",
        "IF(get(buckets, 0) <=> 0, weights, array_prepend(weights, 0D)) AS weights",
    )
    return explode_entries(padded, keep_cols)
