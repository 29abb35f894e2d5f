"""Token ids of a corpus in succinct shard files.

Documents are encoded in the order of their ids, each followed by an end id,
and cut into shards of whole documents.  A shard is stored as a wavelet
matrix: one bit plane per bit of an id, highest first, where every plane lists
the ids ordered by the bits above it.  With the running count of ones, any id
can be read, counted or located from the planes alone.  Shards are rows of
zstd-compressed Parquet files, so any store that Spark writes to will do and
a lost task leaves no partial file.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerostream.llm.encoding import encoder
from aerostream.llm.tables import table
from aerostream.session import new_work_dir

END_ID = 0
SHARD_TOKENS = 1 << 22
SHARDS = "part int, part_start long, doc_ids array<long>, lengths array<long>, n_tokens long, planes array<binary>"
_BLOCK = 512  # bits between two stored counts of ones


class WaveletMatrix:
    """A sequence of ids as bit planes with rank and select."""

    def __init__(self, n: int, planes: list[bytes]):
        self.n = n
        self.planes = [np.frombuffer(p, np.uint8) for p in planes]
        self._ones = [None] * len(planes)

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        ids = np.ascontiguousarray(ids)
        planes = []
        for level in reversed(range(max(1, int(ids.max(initial=0)).bit_length()))):
            bit = (ids >> ids.dtype.type(level)) & ids.dtype.type(1) != 0
            planes.append(np.packbits(bit).tobytes())
            ids = np.concatenate([ids[~bit], ids[bit]])
        return cls(len(ids), planes)

    def ids(self) -> np.ndarray:
        """The whole sequence, rebuilt from the lowest plane up."""
        dtype = np.uint16 if len(self.planes) <= 16 else np.uint32
        ids = np.zeros(self.n, dtype)
        for level, plane in enumerate(reversed(self.planes)):
            bit = np.unpackbits(plane, count=self.n).view(bool)
            zeros = self.n - int(np.count_nonzero(bit))
            above = np.empty(self.n, dtype)
            above[~bit] = ids[:zeros]
            above[bit] = ids[zeros:] | dtype(1 << level)
            ids = above
        return ids

    def _rank(self, level: int, i: int) -> int:
        """Ones among the first ``i`` bits of a plane."""
        plane = self.planes[level]
        if self._ones[level] is None:
            counts = np.add.reduceat(np.bitwise_count(plane), np.arange(0, len(plane), _BLOCK // 8), dtype=np.int64)
            self._ones[level] = np.concatenate([[0], np.cumsum(counts)])
        block = i // _BLOCK
        bits = np.unpackbits(plane[block * _BLOCK // 8:(i + 7) // 8])[:i - block * _BLOCK]
        return int(self._ones[level][block] + np.count_nonzero(bits))

    def _zeros(self, level: int) -> int:
        return self.n - self._rank(level, self.n)

    def access(self, i: int) -> int:
        """The id at position ``i``."""
        value = 0
        for level, plane in enumerate(self.planes):
            bit = (plane[i // 8] >> (7 - i % 8)) & 1
            ones = self._rank(level, i)
            i = self._zeros(level) + ones if bit else i - ones
            value = value << 1 | int(bit)
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``value`` before ``end`` lie below the last plane."""
        start = 0
        for level in range(len(self.planes)):
            first, last = self._rank(level, start), self._rank(level, end)
            if value >> (len(self.planes) - 1 - level) & 1:
                start, end = self._zeros(level) + first, self._zeros(level) + last
            else:
                start, end = start - first, end - last
        return start, end

    def count(self, value: int, end: int | None = None) -> int:
        """How often ``value`` stands before position ``end``."""
        if value >> len(self.planes):
            return 0
        start, end = self._range(value, self.n if end is None else end)
        return end - start

    def locate(self, value: int, k: int) -> int:
        """The position of occurrence ``k`` (from 0) of ``value``."""
        if not 0 <= k < self.count(value):
            raise IndexError(f"id {value} has no occurrence {k}")
        i = self._range(value, self.n)[0] + k
        for level in reversed(range(len(self.planes))):
            bit = value >> (len(self.planes) - 1 - level) & 1
            i = self._select(level, i - self._zeros(level) if bit else i, bit)
        return i

    def _select(self, level: int, k: int, bit: int) -> int:
        """The position of bit number ``k`` (from 0) of one kind in a plane."""
        self._rank(level, 0)
        ones = self._ones[level]
        before = ones if bit else np.arange(len(ones)) * _BLOCK - ones
        block = int(np.searchsorted(before[:-1], k, "right")) - 1
        bits = np.unpackbits(self.planes[level][block * _BLOCK // 8:(block + 1) * _BLOCK // 8])
        return block * _BLOCK + int(np.flatnonzero(bits == bit)[k - before[block]])


def _shards(tokenizer: str):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(tokenizer)
        small = pieces.vocabulary <= 1 << 16
        held, lengths, doc_ids, size, start, part = [], [], [], 0, 0, 0

        def shard() -> pa.RecordBatch:
            n = int(sum(map(len, held)))
            matrix = WaveletMatrix.build(np.concatenate(held))
            one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
            return pa.record_batch({
                "part": pa.array([part], pa.int32()), "part_start": pa.array([start]), "doc_ids": one(pa.concat_arrays(doc_ids)),
                "lengths": one(pa.array(np.concatenate(lengths))), "n_tokens": pa.array([n]),
                "planes": one(pa.array([p.tobytes() for p in matrix.planes], pa.binary()))})

        for batch in batches:
            if batch.num_rows:
                part = batch["part"][0].as_py()
            for row, counts, ids in pieces.encode(batch["text"]):
                ends = np.cumsum(counts)
                ids = np.insert(ids, ends, END_ID)
                held.append(ids.astype(np.uint16) if small else ids)
                lengths.append(counts + 1)
                doc_ids.append(batch["doc_id"].slice(row, len(counts)))
                size += len(ids)
                if size >= SHARD_TOKENS:
                    yield shard()
                    held, lengths, doc_ids, start, size = [], [], [], start + size, 0
        if held:
            yield shard()
    return build


def write_tokens(documents: DataFrame, path: str, tokenizer: str) -> None:
    """Encode all texts and write their shards below ``path`` in ascending ``doc_id`` order.

    Null and empty texts become a lone end id.  Rows that repeat a ``doc_id``
    are written one after the other, ordered by text.  Other columns are left
    out.  No rows give files without shards.
    """
    spark = documents.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    ordered = (documents.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
               .select(F.spark_partition_id().alias("part"), "doc_id", "text"))
    ordered.mapInArrow(_shards(tokenizer), SHARDS).write.option("compression", "zstd").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before; the checksum covers the
    document's ids, end id included, as little-endian 32-bit integers.
    """
    shards = spark.read.schema(SHARDS).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per sort partition
    parts = (shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead")))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                lengths = batch["lengths"][i].values.to_numpy()
                ids = WaveletMatrix(batch["n_tokens"][i].as_py(), [p.as_py() for p in batch["planes"][i]]).ids().astype("<u4")
                ends = np.cumsum(lengths)
                starts = ends - lengths
                raw = memoryview(ids).cast("B")
                sums = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                yield pa.record_batch({
                    "part": pa.array(np.full(len(ends), batch["part"][i].as_py()), pa.int32()),
                    "doc_id": batch["doc_ids"][i].values, "offset": starts + batch["part_start"][i].as_py(),
                    "n_tokens": lengths, "ids_crc32": np.array(sums, np.int64)})

    rows = shards.mapInArrow(documents, "part int, doc_id long, offset long, n_tokens long, ids_crc32 long")
    return rows.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("offset") + F.col("ahead")).alias("start"), "n_tokens", "ids_crc32")


def token_file_index(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token shards and list where each one lies, read back from the files."""
    return index_of_written(table(spark, folder, "documents"), tokenizer)


def index_of_written(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write the documents to new token files in the shared work folder and read their index."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = new_work_dir(documents.sparkSession, "tokens")
    write_tokens(documents, path, tokenizer)
    return read_tokens(documents.sparkSession, path)
