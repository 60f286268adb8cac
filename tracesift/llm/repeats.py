"""Exact substring deduplication across documents, using a suffix array built by prefix-free parsing.

1. Parse each text into phrases. Shuffle only their trigger hashes, to find phrases whose trigger also occurs in
   another document. Only these phrases can start a duplicate, and they are highly repetitive.
2. Bucket those phrases by trigger. Each bucket builds its dictionary and combines the suffix arrays of the dictionary
   and the parse into its part of the corpus suffix order, in which byte-identical substrings are adjacent.
3. In each run of equal substrings, keep those from the first document as originals and remove the others.

A passage shared by many documents counts once per task in each stage. If its trigger is still a hot key because it
has many distinct contexts, its suffixes are distributed individually. For padding and other text with a period of a
few bytes, only the first substrings of each periodic block are parsed, and their result is propagated to the rest.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, octet_length, struct, when, xxhash64
from pyspark.sql.types import StructType

from tracesift.llm.kernels.arrays import (
    HASH_MULTIPLIER,
    to_binary_array,
    to_list_array,
    byte_view,
    merge_spans,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
    slice_by_weight,
    span_mask,
    to_uint64_windows,
)
from tracesift.llm.kernels.periodic import PeriodicBlocks
from tracesift.llm.kernels.prefix_free import (
    PrefixFreeParser,
    factorize_rows,
    string_hashes,
)
from tracesift.llm.parcels import (
    FAN_OUT,
    PACKED_BLOCK_SCHEMA,
    ShuffleRouter,
    make_records,
    cast_records,
    unpack_records,
)
from tracesift.llm.tasks import (
    columns_except,
    limit_arrow_batch_size,
    materialize_and_release,
    named,
)

SORT_BATCH_SIZE = 10_000

# Max number of hot triggers to broadcast. Any other trigger accounts for under 1 / MAX_GROUP_SIZE of all phrases.
MAX_GROUP_SIZE = 1 << 18

# A run of consecutive suffixes in one row. The row is identified by its `doc_id` and row hash (`tag`).
RUN_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("tag", "<u4"), ("start", "<u4"), ("count", "<u2")]
)
PHRASE_DTYPE = np.dtype([*RUN_DTYPE.descr, ("first", "<u2")])

# A phrase with its trigger's hash `key`. `weight` is 1 unless the trigger is already shared within the batch, in
# which case one representative phrase carries the total count and the others have weight 0.
KEYED_PHRASE_DTYPE = np.dtype([*PHRASE_DTYPE.descr, ("key", "<u4"), ("weight", "<u4")])

RESULT_SCHEMA = "has_text boolean, n_bytes long, removed array<struct<start: long, length: long>>, kept binary"


@dataclass(frozen=True)
class PartitionSizing:
    """Partitioning and skew-handling settings. These never affect the result."""

    bucket_text_bytes: int = 6 << 20
    crowded_phrases: int = 10_000
    fan_out: int = FAN_OUT


def with_repeats_removed(
    docs: DataFrame,
    parser: PrefixFreeParser = PrefixFreeParser(),
    sizing: PartitionSizing = PartitionSizing(),
) -> DataFrame:
    """Replace each row's `text` with its size (`n_bytes`), the maximal `removed` byte spans and the `kept` bytes.

    A byte is removed if it is in a substring of `parser.match_bytes` bytes that also occurs in the input text of a
    document with a smaller `doc_id`. Matches never cross document boundaries. Null text is treated as empty.
    Duplicates within a document, or between rows with the same id, are kept. Rows with a null id are kept intact and
    do not affect other rows. Input columns named like the outputs are overwritten. Empty input gives an empty result.
    """
    passthrough_cols = columns_except(docs, ["text", "n_bytes", "removed", "kept"])
    deduplicated = _cut(docs, passthrough_cols, parser, sizing, whole_characters=False)
    return deduplicated.select("carried.*", "n_bytes", "removed", "kept")


def drop_repeats(
    docs: DataFrame,
    parser: PrefixFreeParser = PrefixFreeParser(),
    sizing: PartitionSizing = PartitionSizing(),
) -> DataFrame:
    """Remove the duplicate passages found by `with_repeats_removed` from `docs`, keeping the same columns.

    Partly matched characters are removed entirely, and rows that lose all their text are dropped. Null text stays null.
    """
    deduplicated = _cut(
        docs, columns_except(docs, ["text"]), parser, sizing, whole_characters=True
    )
    text = when(col("has_text"), col("kept").cast("string"))
    remaining_docs = deduplicated.where("n_bytes = 0 OR length(kept) > 0").select(
        "carried.*", text.alias("text")
    )
    return remaining_docs.select(*map(named, docs.columns))


def _cut(
    docs: DataFrame,
    passthrough_cols: list[Column],
    parser: PrefixFreeParser,
    sizing: PartitionSizing,
    whole_characters: bool,
) -> DataFrame:
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_buckets = max(
        text_bytes // sizing.bucket_text_bytes + 1,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    router = ShuffleRouter(num_buckets, sizing.fan_out)
    stages = _DeduplicationStages(
        parser, router, sizing.crowded_phrases, whole_characters
    )

    row_hash = xxhash64("doc_id", "text").bitwiseAND(0xFFFFFFFF)
    doc_cols = [
        col("doc_id").cast("long"),
        row_hash.alias("tag"),
        col("text").cast("binary"),
    ]

    def group_docs_by_bucket() -> GroupedData:
        """Group the documents into buckets of bounded size. Both call sites reuse the same shuffle."""
        bucket = (row_hash % num_buckets).cast("int").alias("destination")
        return docs.select(
            *doc_cols, struct(*passthrough_cols).alias("carried"), bucket
        ).groupBy("destination")

    parsed = (
        docs.select(*doc_cols)
        .where("doc_id IS NOT NULL")
        .mapInArrow(stages.parse, PACKED_BLOCK_SCHEMA)
    )
    matches = (
        router.deliver(parsed, KEYED_PHRASE_DTYPE)
        .groupBy("destination")
        .applyInArrow(
            lambda blocks: stages.find_shared(blocks),
            f"{PACKED_BLOCK_SCHEMA}, trigger long, phrases long",
        )
    )
    matches = materialize_and_release(matches)
    shared = router.deliver(
        matches.select("destination", "parcel").dropna(), PHRASE_DTYPE
    )
    hot_triggers = (
        matches.select("trigger", "phrases")
        .dropna()
        .orderBy(desc("phrases"), "trigger")
        .limit(MAX_GROUP_SIZE)
    )
    hot_triggers = spark.sparkContext.broadcast(
        hot_triggers.toArrow()["trigger"].to_numpy()
    )

    contexts = group_docs_by_bucket().cogroup(shared.groupBy("destination"))
    contexts = contexts.applyInArrow(
        lambda texts, blocks: stages.spell_out(texts, blocks, hot_triggers.value),
        PACKED_BLOCK_SCHEMA,
    )
    contexts = router.deliver(contexts, stages.context).groupBy("destination")
    originals = router.deliver(
        contexts.applyInArrow(
            lambda blocks: stages.find_originals(blocks), PACKED_BLOCK_SCHEMA
        ),
        RUN_DTYPE,
    )
    flagged = shared.withColumn("is_original", lit(False)).union(
        originals.withColumn("is_original", lit(True))
    )
    schema = StructType(
        [
            *docs.select(struct(*passthrough_cols).alias("carried")).schema,
            *StructType.fromDDL(RESULT_SCHEMA),
        ]
    )
    cogrouped = group_docs_by_bucket().cogroup(flagged.groupBy("destination"))
    return cogrouped.applyInArrow(
        lambda texts, blocks: stages.cut(texts, blocks), schema
    )


@dataclass(frozen=True)
class _DeduplicationStages:
    parsing: PrefixFreeParser
    routing: ShuffleRouter
    crowded_phrases: int
    whole_characters: bool

    @property
    def context(self) -> np.dtype:
        return np.dtype(
            [*PHRASE_DTYPE.descr, ("bytes", "u1", (self.parsing.context_bytes,))]
        )

    def _addresses(
        self, windows: np.ndarray, positions: np.ndarray, width: int
    ) -> np.ndarray:
        """Return each substring's routing key: its bucket in the high 32 bits and its in-bucket key in the low 32."""
        hashes = string_hashes(windows, positions, width)
        buckets = (hashes >> np.uint64(32)) * np.uint64(
            self.routing.destinations
        ) >> np.uint64(32)
        return (buckets << np.uint64(32) | hashes.astype(np.uint32)).view(np.int64)

    def _send_home(self, runs: np.ndarray) -> pa.Table:
        return self.routing.pack(runs, runs["tag"] % self.routing.destinations)

    def parse(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Parse texts into phrases and route each to its trigger's bucket. Zero-weight phrases can go to any bucket."""
        for batch in batches:
            texts, offsets = byte_view(batch["text"])
            data, segment_offsets, source_starts = PeriodicBlocks(
                texts, offsets, self.parsing.match_bytes
            ).pieces()
            segment_ids, triggers, starts, counts = self.parsing.phrases(
                data, segment_offsets
            )
            segment_rows = np.searchsorted(offsets, source_starts, "right") - 1
            rows = segment_rows[segment_ids]
            shifts = source_starts - offsets[segment_rows] - segment_offsets[:-1]
            doc_ids = batch["doc_id"].to_numpy()[rows]
            row_hashes = batch["tag"].to_numpy()[rows]
            routing_keys = self._addresses(
                to_uint64_windows(data), triggers, self.parsing.trigger_bytes
            )

            order, bounds, is_shared = _group(routing_keys, doc_ids)
            group_starts = bounds[:-1][is_shared]
            group_sizes = np.diff(bounds)[is_shared]
            weights = np.ones(len(rows), np.uint32)
            weights[order[concat_ranges(group_starts, group_sizes)]] = 0
            weights[order[group_starts]] = group_sizes
            first_offsets = self.parsing.reach - (triggers - starts)
            run_fields = {
                "doc_id": doc_ids,
                "tag": row_hashes,
                "start": starts + shifts[segment_ids],
                "count": counts,
            }
            phrases = make_records(
                KEYED_PHRASE_DTYPE,
                **run_fields,
                first=first_offsets,
                key=routing_keys,
                weight=weights,
            )
            buckets = np.where(
                weights > 0, routing_keys >> 32, row_hashes % self.routing.destinations
            )
            yield from self.routing.pack(phrases, buckets).to_batches()

    def find_shared(self, blocks: pa.Table) -> pa.Table:
        """Route phrases whose trigger is in multiple documents to their document's bucket, and list hot triggers."""
        phrases = unpack_records(blocks["parcel"], KEYED_PHRASE_DTYPE)
        order, bounds, is_shared = _group(
            phrases["key"].astype(np.int64), phrases["doc_id"]
        )
        weights = phrases["weight"][order]
        is_shared |= np.diff(lengths_to_offsets(weights != 1)[bounds]) > 0
        shared = cast_records(
            phrases.take(np.sort(order[np.repeat(is_shared, np.diff(bounds))])),
            PHRASE_DTYPE,
        )

        phrase_counts = np.diff(lengths_to_offsets(weights)[bounds])
        hot_idx = np.flatnonzero(phrase_counts > self.crowded_phrases)
        triggers = blocks["destination"][0].as_py() << 32 | phrases["key"][
            order[bounds[hot_idx]]
        ].astype(np.int64)
        results = [
            self._send_home(shared),
            pa.table({"trigger": triggers, "phrases": phrase_counts[hot_idx]}),
        ]
        return pa.concat_tables(results, promote_options="default")

    def spell_out(
        self, texts: pa.Table, blocks: pa.Table, hot_triggers: np.ndarray
    ) -> pa.Table:
        """Attach context bytes to the shared phrases and route them to the buckets that will sort their suffixes."""
        text_group = _TextGroup(texts)
        parser = self.parsing
        windows = to_uint64_windows(text_group.data)

        def with_context_bytes(runs: np.ndarray) -> np.ndarray:
            contexts = parser.contexts(
                text_group.data, text_group.places(runs), runs["first"], runs["count"]
            )
            return _filter_to_first_document(
                cast_records(runs, self.context, bytes=contexts)
            )[0]

        phrases = with_context_bytes(unpack_records(blocks["parcel"], PHRASE_DTYPE))
        triggers = text_group.places(phrases) + parser.reach - phrases["first"]
        routing_keys = self._addresses(windows, triggers, parser.trigger_bytes)
        is_hot = np.isin(routing_keys, hot_triggers)
        hot_suffixes = with_context_bytes(
            _explode_suffix_runs(phrases.compress(is_hot))
        )
        records = np.concatenate([phrases.compress(~is_hot), hot_suffixes])
        routing_keys = np.append(
            routing_keys[~is_hot],
            self._addresses(
                windows, text_group.places(hot_suffixes), parser.match_bytes
            ),
        )
        return self.routing.pack(records, routing_keys >> 32)

    def find_originals(self, blocks: pa.Table) -> pa.Table:
        """Find suffix runs with no match in a document with a smaller id, and route them to their document's bucket."""
        records = unpack_records(blocks["parcel"], self.context)
        trigger_ids = self._triggers(records)
        order = np.argsort(trigger_ids)
        bounds = find_run_offsets(trigger_ids[order])
        batches = slice_by_weight(np.diff(bounds), SORT_BATCH_SIZE)
        runs = [
            self._originals(
                records.take(order[bounds[batch.start] : bounds[batch.stop]])
            )
            for batch in batches
        ]
        return self._send_home(np.concatenate(runs))

    def _triggers(self, records: np.ndarray) -> np.ndarray:
        """Return each record's trigger as an integer id, with one id per distinct trigger."""
        return factorize_rows(
            records["bytes"][:, self.parsing.reach : self.parsing.match_bytes]
        )[1]

    def _originals(self, records: np.ndarray) -> np.ndarray:
        records, context_ids = _filter_to_first_document(records)
        representative_idx = np.empty(context_ids.max() + 1, np.int64)
        representative_idx[context_ids] = np.arange(len(records))
        # Triggers with only one distinct context need no suffix sorting.
        contexts_per_trigger = np.diff(
            find_run_offsets(self._triggers(records.take(representative_idx)))
        )
        needs_sort = np.repeat(contexts_per_trigger > 1, contexts_per_trigger)
        contexts = records.take(representative_idx[needs_sort])
        suffix_counts = contexts["count"].astype(np.int64)

        order, bounds = self.parsing.suffix_order(
            contexts["bytes"], contexts["first"].astype(np.int64), suffix_counts
        )
        doc_ids = np.repeat(contexts["doc_id"], suffix_counts)[order]
        is_original = np.empty(len(order), bool)
        is_original[order] = doc_ids == np.repeat(
            np.minimum.reduceat(doc_ids, bounds[:-1]), np.diff(bounds)
        )

        record_idx = np.flatnonzero(needs_sort[context_ids])
        context_rows = (np.cumsum(needs_sort) - 1)[context_ids[record_idx]]
        suffix_starts = lengths_to_offsets(suffix_counts)[context_rows]
        record_offsets = lengths_to_offsets(suffix_counts[context_rows])
        is_original_suffix = is_original[
            concat_ranges(suffix_starts, suffix_counts[context_rows])
        ]
        parent_idx = offsets_to_parent_indices(record_offsets)
        bounds = find_run_offsets(parent_idx, is_original_suffix)
        is_original_run = is_original_suffix[bounds[:-1]]
        starts = bounds[:-1][is_original_run]
        lengths = np.diff(bounds)[is_original_run]
        full_runs = make_records(
            RUN_DTYPE, **{name: records[name] for name in RUN_DTYPE.names}
        )
        runs = full_runs.take(record_idx[parent_idx[starts]])
        runs["start"], runs["count"] = (
            runs["start"] + starts - record_offsets[parent_idx[starts]],
            lengths,
        )
        return np.concatenate([full_runs.compress(~needs_sort[context_ids]), runs])

    def cut(self, texts: pa.Table, blocks: pa.Table) -> pa.Table:
        """Remove the substrings that start at shared suffixes not marked as originals."""
        text_group = _TextGroup(texts)
        shared = unpack_records(
            blocks["parcel"].filter(pc.invert(blocks["is_original"])), PHRASE_DTYPE
        )
        originals = unpack_records(
            blocks["parcel"].filter(blocks["is_original"]), RUN_DTYPE
        )
        is_duplicate = text_group.covered_by(shared) & ~text_group.covered_by(originals)
        PeriodicBlocks(
            text_group.data, text_group.offsets, self.parsing.match_bytes
        ).extend(is_duplicate)
        starts, stops = (
            np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        rows = np.searchsorted(text_group.offsets, starts, "right") - 1
        stops = stops + self.parsing.match_bytes - 1
        if self.whole_characters:
            starts, stops = text_group.widen_to_characters(rows, starts, stops)

        # Offset by row index so that spans from adjacent texts are not merged.
        starts, stops = merge_spans(starts + rows, stops + rows)
        bounds = np.searchsorted(
            starts, text_group.offsets + np.arange(len(text_group.offsets))
        )
        rows = offsets_to_parent_indices(bounds)
        lengths = stops - starts
        starts = starts - rows
        spans = pa.StructArray.from_arrays(
            [starts - text_group.offsets[rows], lengths], ["start", "length"]
        )
        kept_bytes = text_group.data[
            ~span_mask(starts, starts + lengths, len(text_group.data))
        ]
        results = {
            "carried": texts["carried"],
            "has_text": texts["text"].is_valid(),
            "n_bytes": np.diff(text_group.offsets),
            "removed": to_list_array(spans, bounds),
            "kept": to_binary_array(
                kept_bytes, text_group.offsets - lengths_to_offsets(lengths)[bounds]
            ),
        }
        return pa.table(results)


class _TextGroup:
    """A group of texts, indexed by row key for looking up suffix runs."""

    def __init__(self, texts: pa.Table):
        self.data, self.offsets = byte_view(texts["text"].combine_chunks())
        keys = self._row_keys(
            pc.fill_null(texts["doc_id"], 0).to_numpy(), texts["tag"].to_numpy()
        )
        self._by_key = np.argsort(keys)
        self._keys = keys[self._by_key]

    @staticmethod
    def _row_keys(doc_ids: np.ndarray, row_hashes: np.ndarray) -> np.ndarray:
        return doc_ids.astype(np.uint64) * HASH_MULTIPLIER + row_hashes.astype(
            np.uint64
        )

    def places(self, runs: np.ndarray) -> np.ndarray:
        """Return each run's start offset in `data`. Duplicate rows resolve to a single copy."""
        rows = self._by_key[
            np.searchsorted(self._keys, self._row_keys(runs["doc_id"], runs["tag"]))
        ]
        return self.offsets[rows] + runs["start"]

    def covered_by(self, runs: np.ndarray) -> np.ndarray:
        starts = self.places(runs)
        is_covered = span_mask(
            *merge_spans(starts, starts + runs["count"]), len(self.data)
        )
        for i in np.flatnonzero(self._keys[1:] == self._keys[:-1]):
            source, target = (
                slice(*self.offsets[row : row + 2]) for row in self._by_key[i : i + 2]
            )
            is_covered[target] = is_covered[source]
        return is_covered

    def widen_to_characters(
        self, rows: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        for _ in range(3):
            starts = starts - (
                (self.data[starts] >> 6 == 0b10) & (starts > self.offsets[rows])
            )
            stops = stops + (
                (self.data.take(stops, mode="clip") >> 6 == 0b10)
                & (stops < self.offsets[rows + 1])
            )
        return starts, stops


def _group(
    keys: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sort order of `keys`, the group offsets in it, and whether each group spans multiple documents."""
    order = np.argsort(keys)
    bounds = find_run_offsets(keys[order])
    doc_ids = doc_ids[order]
    doc_id_changes = lengths_to_offsets(doc_ids[1:] != doc_ids[:-1])
    return order, bounds, doc_id_changes[bounds[1:] - 1] > doc_id_changes[bounds[:-1]]


def _filter_to_first_document(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the records with the smallest `doc_id` per context and their context ids, assigned in first-seen order."""
    representative_idx, context_ids = factorize_rows(
        records["bytes"], records["first"], records["count"]
    )
    doc_ids = records["doc_id"].copy()
    min_doc_ids = doc_ids[representative_idx]
    np.minimum.at(min_doc_ids, context_ids, doc_ids)
    is_first = doc_ids == min_doc_ids[context_ids]
    return records.compress(is_first), context_ids[is_first]


def _explode_suffix_runs(runs: np.ndarray) -> np.ndarray:
    suffixes = np.repeat(runs, runs["count"])
    shifts = concat_ranges(np.zeros(len(runs), np.int64), runs["count"])
    suffixes["start"], suffixes["first"], suffixes["count"] = (
        suffixes["start"] + shifts,
        suffixes["first"] + shifts,
        1,
    )
    return suffixes
