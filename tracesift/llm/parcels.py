"""Pack small fixed-size records into one compressed block per destination to reduce the number of shuffled rows."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tracesift.llm.kernels.arrays import lengths_to_offsets, find_run_offsets

PACKED_BLOCK_SCHEMA = "destination int, parcel binary"
FAN_OUT = 1024


def make_records(kind: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array of dtype `kind` from `fields`, zero-filling any other fields."""
    records = np.zeros(len(next(iter(fields.values()))), kind)
    for name, values in fields.items():
        records[name] = values
    return records


def cast_records(
    records: np.ndarray, kind: np.dtype, **fields: np.ndarray
) -> np.ndarray:
    """Cast `records` to dtype `kind`, copying the fields common to both dtypes and setting the given `fields`."""
    return make_records(
        kind,
        **{name: records[name] for name in kind.names if name in records.dtype.names}
        | fields
    )


def unpack_records(blocks: pa.ChunkedArray, kind: np.dtype) -> np.ndarray:
    buffers = list(map(zstandard.ZstdDecompressor().decompress, blocks.to_pylist()))
    offsets = lengths_to_offsets(
        [len(buffer) // kind.itemsize for buffer in buffers]
    ).tolist()
    records = np.empty(offsets[-1], kind)
    for buffer, (start, stop) in zip(buffers, pairwise(offsets)):
        for name, (field_dtype, field_offset) in kind.fields.items():
            records[name][start:stop] = np.frombuffer(
                buffer, field_dtype, stop - start, field_offset * (stop - start)
            )
    return records


@dataclass(frozen=True)
class ShuffleRouter:
    """Routes packed blocks to destination ids in `range(destinations)`.

    With many destinations, a task would have only a record or two for each. Instead, it packs records into at most
    `fan_out` destination ranges, which each later shuffle splits further. This keeps block size stable at any scale.
    """

    destinations: int
    fan_out: int = FAN_OUT

    def pack(self, records: np.ndarray, destinations: np.ndarray) -> pa.Table:
        return _pack_records(records, destinations, self._widths()[0])

    def deliver(self, blocks: DataFrame, kind: np.dtype) -> DataFrame:
        """Shuffle and repack the output of `pack` until each block has a single `destination`."""
        for width, next_width in pairwise(self._widths()):
            salt = pmod(xxhash64("parcel"), lit(width)).alias("share")
            blocks = blocks.groupBy("destination", salt).applyInArrow(
                _make_repacker(kind, next_width), PACKED_BLOCK_SCHEMA
            )
        return blocks

    def _widths(self) -> list[int]:
        widths = [1]
        while widths[0] * self.fan_out < self.destinations:
            widths.insert(0, widths[0] * self.fan_out)
        return widths


def _with_destination_field(kind: np.dtype) -> np.dtype:
    return np.dtype([*kind.descr, ("destination", "<i4")])


def _make_repacker(kind: np.dtype, width: int) -> Callable[[pa.Table], pa.Table]:
    def repack(blocks: pa.Table) -> pa.Table:
        records = unpack_records(blocks["parcel"], _with_destination_field(kind))
        return _pack_records(cast_records(records, kind), records["destination"], width)

    return repack


def _pack_records(
    records: np.ndarray, destinations: np.ndarray, width: int
) -> pa.Table:
    """Pack records into one block per range of `width` destinations, using a columnar layout for better compression."""
    if width > 1:
        records = cast_records(
            records, _with_destination_field(records.dtype), destination=destinations
        )
    range_ids = (destinations // width).astype(
        np.min_scalar_type(int(destinations.max(initial=0)) // width)
    )
    order = np.argsort(range_ids, kind="stable")
    records, bounds = records.take(order), find_run_offsets(range_ids[order])
    compressor = zstandard.ZstdCompressor()

    def compress_block(batch: np.ndarray) -> bytes:
        stream = compressor.compressobj(batch.nbytes)
        flush_mode = zstandard.COMPRESSOBJ_FLUSH_BLOCK
        chunks = [
            stream.compress(batch[name].tobytes()) + stream.flush(flush_mode)
            for name in batch.dtype.names
        ]
        return b"".join([*chunks, stream.flush()])

    blocks = pa.array(
        [compress_block(records[start:stop]) for start, stop in pairwise(bounds)],
        pa.binary(),
    )
    return pa.table(
        {
            "destination": range_ids[order[bounds[:-1]]].astype(np.int32),
            "parcel": blocks,
        }
    )
