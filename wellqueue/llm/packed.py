"""Shuffle large numbers of small records as compressed blocks.

One Spark row per byte of text would be twenty times the size of the text. Instead, each task groups its NumPy records
by target partition, and Spark shuffles one row per group. Every record has ``doc_id`` as its first field and has an
``offset``; records to be sorted also have ``key`` as their last field.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from wellqueue.llm.arrays import (
    dense_ranks,
    hash_columns,
    prefix_sums,
    argsort_rows,
    is_run_start,
)
from wellqueue.scratch import materialize, release

RECORDS_PER_TASK = 2**20
MIN_RECORDS_PER_TASK = 2**16
RECORDS_PER_BLOCK = 2**18

# Chunk size for element-wise operations, which keeps temporary arrays small.
RECORDS_PER_STEP = 2**15

# Bounds the size of the key sample and of the pivot array sent to every task.
MAX_PARTITIONS = 2**18
SAMPLES_PER_PARTITION = 24

# Keys are sampled from this fraction of the rows, or from more if needed to cover this many records.
SAMPLED_SHARE, SAMPLED_RECORDS = 0.05, 2**23

# Above this many target partitions, shuffle in two stages; blocks would otherwise be too small to be efficient.
MAX_FAN_OUT = 1024

# Large shuffles run in several passes to limit the data shuffled at once. Each pass scans the full input.
PARTITIONS_PER_TURN = 128
MAX_PASSES = 4

BLOCK_SCHEMA = "partition int, size long, block binary"
_BLOCK_ARROW_SCHEMA = pa.schema(
    {"partition": pa.int32(), "size": pa.int64(), "block": pa.binary()}
)

RecordSource = Callable[[pa.RecordBatch], Iterable[np.ndarray]]


def make_records(
    dtype: np.dtype, template: np.ndarray, **fields: np.ndarray
) -> np.ndarray:
    """Build records from the given ``fields``, copying all other fields from ``template``."""
    records = np.empty(len(template), dtype)
    for name in dtype.names:
        records[name] = fields[name] if name in fields else template[name]
    return records


def make_filtered_records(
    dtype: np.dtype, template: np.ndarray, mask: np.ndarray, **fields: np.ndarray
) -> np.ndarray:
    """Apply `make_records` to the rows selected by ``mask``, in chunks to avoid a full copy of ``template``."""
    records = np.empty(np.count_nonzero(mask), dtype)
    written = 0
    for chunk in _chunk_slices(len(template)):
        indices = np.flatnonzero(mask[chunk])
        chunk_fields = {
            name: values[chunk].take(indices) for name, values in fields.items()
        }
        chunk_records = make_records(
            dtype, template[chunk].take(indices), **chunk_fields
        )
        records[written : written + len(indices)].view(np.uint8)[:] = (
            chunk_records.view(np.uint8)
        )
        written += len(indices)
    return records


def choose_num_partitions(spark: SparkSession, records: int) -> int:
    """Return enough partitions to bound task size, scaling up to the session default unless tasks would be tiny."""
    default = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        records // MIN_RECORDS_PER_TASK,
    )
    return min(max(records // RECORDS_PER_TASK + 1, default), MAX_PARTITIONS)


def pack(records: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Serialize records as the first record, a mask of varying bytes, and one compressed plane per varying byte.

    The byte planes of the position fields are delta-encoded.
    """
    planes = records.view(np.uint8).reshape(len(records), -1).T.copy()
    is_varying = planes.min(axis=1) != planes.max(axis=1)
    planes = planes[is_varying]
    position_planes = planes[: is_varying[: _position_bytes(records.dtype)].sum()]
    position_planes[:, 1:] = position_planes[:, 1:] - position_planes[:, :-1]
    stream = compressor.compressobj(planes.size)
    compressed_planes = [
        stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join(
        [
            records[:1].tobytes(),
            is_varying.tobytes(),
            *compressed_planes,
            stream.flush(),
        ]
    )


def unpack(blocks: pa.Table | pa.RecordBatch, dtype: np.dtype) -> np.ndarray:
    """Deserialize ``BLOCK_SCHEMA`` rows into a single record array."""
    width = dtype.itemsize
    position_bytes = _position_bytes(dtype)
    decompressor = zstandard.ZstdDecompressor()
    boundaries = prefix_sums(blocks["size"].to_numpy())
    records = np.empty((boundaries[-1], width), np.uint8)
    for value, (start, stop) in zip(blocks["block"], pairwise(boundaries), strict=True):
        block, chunk = value.as_py(), records[start:stop]
        chunk[:] = np.frombuffer(block[:width] * len(chunk), np.uint8).reshape(
            chunk.shape
        )
        planes = np.frombuffer(
            decompressor.decompress(block[2 * width :]), np.uint8
        ).reshape(-1, len(chunk))
        for byte_index, plane in zip(
            compress(range(width), block[width : 2 * width]), planes, strict=True
        ):
            chunk[:, byte_index] = (
                plane.cumsum(dtype=np.uint8) if byte_index < position_bytes else plane
            )
    return records.view(dtype).ravel()


def to_blocks(groups: Iterable[tuple[int, np.ndarray]]) -> pa.Table:
    """Serialize each partition's records into ``BLOCK_SCHEMA`` rows."""
    compressor = zstandard.ZstdCompressor(level=1)
    rows = [
        {"partition": partition, "size": len(chunk), "block": pack(chunk, compressor)}
        for partition, records in groups
        for chunk in (
            records[i : i + RECORDS_PER_BLOCK]
            for i in range(0, len(records), RECORDS_PER_BLOCK)
        )
    ]
    return pa.Table.from_pylist(rows, _BLOCK_ARROW_SCHEMA)


def _chunk_slices(size: int) -> Iterator[slice]:
    return (
        slice(start, start + RECORDS_PER_STEP)
        for start in range(0, size, RECORDS_PER_STEP)
    )


def _position_bytes(dtype: np.dtype) -> int:
    field_dtype, field_start = dtype.fields["offset"]
    return field_start + field_dtype.itemsize


@dataclass(frozen=True)
class RecordShuffle:
    """Shuffles each record to the partition assigned by the partitioner ``route``.

    ``route`` must depend only on the record, so that a retried task produces the same partitioning. A partition is
    processed in pass ``partition % turns``. Under `eager_shuffle_cleanup`, each pass frees its shuffle files.
    """

    dtype: np.dtype
    partitions: int
    route: Callable[[np.ndarray], np.ndarray]
    fan_out: int = MAX_FAN_OUT
    turns: int = field(init=False)

    def __post_init__(self) -> None:
        object.__setattr__(
            self, "turns", min(-(-self.partitions // PARTITIONS_PER_TURN), MAX_PASSES)
        )

    def exchange(
        self,
        rows: DataFrame,
        source: RecordSource,
        process: Callable[[np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Run `send_all` and `receive` one pass at a time, and materialize the result."""
        blocks_by_pass = (
            self.send_all(rows, self._in_turn(source, pass_id))
            for pass_id in range(self.turns)
        )
        return materialize(
            *(self.receive(blocks, process, schema) for blocks in blocks_by_pass)
        )

    def deliver(
        self, blocks: DataFrame, process: Callable[[np.ndarray], pa.Table], schema: str
    ) -> DataFrame:
        """Run `receive` on materialized ``blocks`` pass by pass, materialize the result and release ``blocks``."""
        blocks_by_pass = (
            blocks.filter(col("partition") % self.turns == pass_id)
            for pass_id in range(self.turns)
        )
        result = materialize(
            *(
                self.receive(pass_blocks, process, schema)
                for pass_blocks in blocks_by_pass
            )
        )
        release(blocks)
        return result

    def send(self, records: np.ndarray) -> pa.Table:
        """Partition and serialize ``records`` into ``BLOCK_SCHEMA`` rows. Runs inside a task."""
        return self._grouped(records, self._first_hop)

    def send_all(self, rows: DataFrame, source: RecordSource) -> DataFrame:
        """Extract records from ``rows`` with ``source`` and serialize them into ``BLOCK_SCHEMA`` rows."""

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            buffer, num_buffered = [], 0
            for records in (records for batch in batches for records in source(batch)):
                buffer.append(records)
                num_buffered += len(records)
                if num_buffered >= RECORDS_PER_TASK // 2:
                    yield from self.send(self._joined(buffer)).to_batches()
                    buffer, num_buffered = [], 0
            if num_buffered:
                yield from self.send(self._joined(buffer)).to_batches()

        return rows.mapInArrow(pack_batches, BLOCK_SCHEMA)

    def receive(
        self, blocks: DataFrame, process: Callable[[np.ndarray], pa.Table], schema: str
    ) -> DataFrame:
        """Shuffle ``blocks`` and apply ``process`` to the records of each non-empty partition."""

        def forward_records(records: np.ndarray) -> pa.Table:
            return self._grouped(records, self.route)

        if self._tasks > self.fan_out:
            blocks = self._hop(blocks, forward_records, BLOCK_SCHEMA)
        return self._hop(blocks, process, schema)

    @property
    def _tasks(self) -> int:
        return -(-self.partitions // self.turns)

    def _first_hop(self, records: np.ndarray) -> np.ndarray:
        partition_ids = self.route(records)
        if self._tasks > self.fan_out:
            relay_ids = (
                hash_columns(records["doc_id"], records["offset"] // RECORDS_PER_BLOCK)
                % self.fan_out
            )
            partition_ids = (
                partition_ids
                + (relay_ids - partition_ids // self.turns % self.fan_out) * self.turns
            )
        return partition_ids

    def _in_turn(self, source: RecordSource, pass_id: int) -> RecordSource:
        def read_pass_records(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
            return (
                records.compress(self.route(records) % self.turns == pass_id)
                for records in source(batch)
            )

        return read_pass_records if self.turns > 1 else source

    def _hop(
        self, blocks: DataFrame, process: Callable[[np.ndarray], pa.Table], schema: str
    ) -> DataFrame:
        def run(rows: pa.Table) -> pa.Table:
            return process(unpack(rows, self.dtype))

        by_task = blocks.withColumn(
            "partition", expr(f"int(partition DIV {self.turns})")
        )
        return (
            by_task.repartitionById(self._tasks, col("partition"))
            .groupBy("partition")
            .applyInArrow(run, schema)
        )

    def _grouped(
        self, records: np.ndarray, route: Callable[[np.ndarray], np.ndarray]
    ) -> pa.Table:
        partition_ids = np.empty(len(records), np.int32)
        for chunk in _chunk_slices(len(records)):
            partition_ids[chunk] = route(records[chunk])
        order = argsort_rows(partition_ids)
        partition_ids = partition_ids[order]
        bounds = [*np.flatnonzero(is_run_start(partition_ids)), len(partition_ids)]
        return to_blocks(
            (partition_ids[start], records.take(order[start:stop]))
            for start, stop in pairwise(bounds)
        )

    def _joined(self, chunks: Iterable[np.ndarray]) -> np.ndarray:
        return np.concatenate([chunk.view(np.uint8) for chunk in chunks]).view(
            self.dtype
        )


@dataclass(frozen=True)
class KeyRanges:
    """A range partitioner that splits keys at sampled ``pivots`` into ranges with roughly equal record counts.

    A hot key that is too frequent for one task is sampled as a pivot, repeatedly if needed, and its records are salted
    across all ranges that it bounds. A task that receives a pivot key therefore sees only some of its records.
    """

    pivots: np.ndarray

    @classmethod
    def sample(cls, rows: DataFrame, source: RecordSource, records: int) -> "KeyRanges":
        """Sample pivots from the records that ``source`` extracts from ``rows``; ``records`` estimates their count."""
        row_fraction = min(max(SAMPLED_SHARE, SAMPLED_RECORDS / (records + 1)), 1.0)
        partitions = choose_num_partitions(rows.sparkSession, records)
        key_fraction = min(
            partitions * SAMPLES_PER_PARTITION / (row_fraction * records + 1), 1.0
        )

        def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in (
                chunk for batch in batches for chunk in source(batch) if len(chunk)
            ):
                rng = np.random.default_rng(chunk[:1].view(np.uint8).tolist())
                keys = chunk["key"][
                    rng.integers(
                        len(chunk), size=rng.binomial(len(chunk), key_fraction)
                    )
                ]
                yield pa.record_batch(
                    {
                        "key": pa.array(
                            keys.view(f"V{keys.itemsize}").tolist(), pa.binary()
                        )
                    }
                )

        samples = []
        if partitions > 1:
            samples = (
                rows.sample(row_fraction, seed=0)
                .mapInArrow(sample_keys, "key binary")
                .toArrow()["key"]
                .to_pylist()
            )
        keys = np.sort(np.array(samples, np.bytes_))
        return cls(
            keys[np.arange(1, partitions) * len(keys) // partitions]
            if samples
            else keys
        )

    def shuffle(self, dtype: np.dtype) -> RecordShuffle:
        """Return a shuffle that partitions records by these key ranges."""
        return RecordShuffle(dtype, len(self.pivots) + 1, self._route)

    def classify(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the dense ranks of one range's keys and, for each rank, its first range and whether it is a pivot."""
        ranks = dense_ranks(*_split_key_words(keys))
        # Only the minimum and maximum keys can be pivots; all keys between them belong to the same range.
        num_distinct = ranks.max() + 1
        first, last = self.span(
            keys[[ranks.argmin(), (ranks == 1).argmax(), ranks.argmax()]]
        )
        span_indices = np.ones(num_distinct, np.int8)
        span_indices[0], span_indices[-1] = 0, 2
        return ranks, first[span_indices], (last > first)[span_indices]

    def _route(self, records: np.ndarray) -> np.ndarray:
        first, last = self.span(records["key"])
        salted = np.flatnonzero(last > first)
        first[salted] += (
            hash_columns(records["doc_id"][salted], records["offset"][salted])
            % (last - first + 1)[salted]
        )
        return first

    def span(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last range for each key. An eight-byte prefix comparison resolves nearly all keys."""
        if not len(self.pivots):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        prefixes = next(_split_key_words(keys))
        pivot_prefixes = next(_split_key_words(self.pivots))
        first = np.searchsorted(pivot_prefixes, prefixes)
        ties = np.flatnonzero(pivot_prefixes.take(first, mode="clip") == prefixes)
        last = first.copy()
        first[ties], last[ties] = (
            np.searchsorted(self.pivots, keys[ties], side) for side in ("left", "right")
        )
        return first, last


def _split_key_words(keys: np.ndarray) -> Iterator[np.ndarray]:
    """Split byte strings into order-preserving columns of 64-bit words, most significant first."""
    return (column.astype(np.uint64) for column in keys[:, None].view(">u8").T)
