"""Token shards: the ids of a corpus in document order, as wavelet matrices in compressed files.

A shard is one row of a Parquet table: the documents it holds, and one bit-plane per binary digit of
the ids. The planes take as many bits as the ids need, and answer from the compressed form which
token stands at a place, how often a token occurs before it, and where it occurs for the k-th time.
For that, a shard also stores how many ones each plane has before every 64th byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from velostar.llm.common import small_batches
from velostar.llm.pieces import PieceIds, load_tokenizer, tokenizer_json
from velostar.plans.storage import write_table

SHARD_DDL = "part int, part_start bigint, n_tokens bigint, doc_ids array<bigint>, doc_tokens array<bigint>, planes array<binary>, ranks array<binary>"
#: Bytes of a plane between two stored counts of ones.
RANK_BYTES = 64


class WaveletMatrix:
    """A sequence of ids as bit-planes, highest digit first; each plane sorts the next one stably."""

    def __init__(self, planes: list[bytes], ranks: list[bytes], size: int):
        self.planes, self.ranks, self.size = planes, ranks, size

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        planes, ranks, width = [], [], max(1, int(ids.max(initial=0)).bit_length())
        ids = ids.astype(np.uint16 if width <= 16 else np.uint32)
        for shift in range(width - 1, -1, -1):
            ones = (ids & ids.dtype.type(1 << shift)).astype(bool)
            octets = np.packbits(ones)
            planes.append(octets.tobytes())
            ranks.append(ones_before_blocks(octets).tobytes())
            ids = np.concatenate([np.compress(~ones, ids), np.compress(ones, ids)])
        return cls(planes, ranks, len(ids))

    def ids(self) -> np.ndarray:
        """The whole sequence."""
        values = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for depth in range(len(self.planes) - 1, -1, -1):
            octets, _, zeros = self._plane(depth)
            ones = np.unpackbits(octets, count=self.size).view(bool)
            above = np.empty_like(values)
            above[~ones] = values[:zeros]
            above[ones] = values[zeros:] | values.dtype.type(1 << len(self.planes) - 1 - depth)
            values = above
        return values

    def _plane(self, depth: int) -> tuple[np.ndarray, np.ndarray, int]:
        """A plane's bytes, the ones before each of its blocks (all of them at last), and its number of zeros."""
        before = np.frombuffer(self.ranks[depth], "<u4")
        return np.frombuffer(self.planes[depth], np.uint8), before, self.size - int(before[-1])

    def _ones_before(self, depth: int, place: int) -> int:
        octets, before, _ = self._plane(depth)
        block, byte, rest = place // (8 * RANK_BYTES), place >> 3, place & 7
        ones = int(before[block]) + int(np.bitwise_count(octets[block * RANK_BYTES : byte]).sum())
        return ones + (int(octets[byte] >> (8 - rest)).bit_count() if rest else 0)

    def access(self, place: int) -> int:
        """The id at a place."""
        value = 0
        for depth in range(len(self.planes)):
            octets, _, zeros = self._plane(depth)
            ones = self._ones_before(depth, place)
            bit = int(octets[place >> 3]) >> (7 - (place & 7)) & 1
            place = zeros + ones if bit else place - ones
            value = value << 1 | bit
        return value

    def _descend(self, token: int, place: int) -> tuple[int, int]:
        """Where the token's run begins below the last plane, and where ``place`` leads there."""
        start = 0
        for depth in range(len(self.planes)):
            first, last = self._ones_before(depth, start), self._ones_before(depth, place)
            if token >> (len(self.planes) - 1 - depth) & 1:
                zeros = self._plane(depth)[2]
                start, place = zeros + first, zeros + last
            else:
                start, place = start - first, place - last
        return start, place

    def rank(self, token: int, place: int) -> int:
        """How often the token occurs before a place."""
        if token >> len(self.planes):
            return 0
        start, end = self._descend(token, place)
        return end - start

    def select(self, token: int, k: int) -> int:
        """The place of the token's k-th occurrence, counted from 0."""
        if k >= self.rank(token, self.size):
            raise IndexError(f"token {token} occurs less than {k + 1} times")
        place = self._descend(token, 0)[0] + k
        for depth in range(len(self.planes) - 1, -1, -1):
            zeros, ones = self._plane(depth)[2], token >> (len(self.planes) - 1 - depth) & 1
            place = self._select_bit(depth, ones, place - zeros if ones else place)
        return place

    def _select_bit(self, depth: int, bit: int, k: int) -> int:
        octets, before, _ = self._plane(depth)
        counts = before if bit else 8 * RANK_BYTES * np.arange(len(before)) - before
        block = int(np.searchsorted(counts[:-1], k, side="right")) - 1
        bits = np.unpackbits(octets[block * RANK_BYTES : (block + 1) * RANK_BYTES])
        return 8 * RANK_BYTES * block + int(np.flatnonzero(bits == bit)[k - int(counts[block])])


def ones_before_blocks(octets: np.ndarray) -> np.ndarray:
    """The ones before each block of RANK_BYTES bytes, and those of all blocks."""
    counts = np.bitwise_count(octets)
    starts = np.arange(0, len(octets), RANK_BYTES)
    in_blocks = np.add.reduceat(counts, starts, dtype=np.uint32) if len(octets) else np.empty(0, np.uint32)
    return np.concatenate([[0], np.cumsum(in_blocks)]).astype("<u4")


PIECES: dict[int, PieceIds] = {}


def piece_ids(json_text: str) -> PieceIds:
    """The worker's table of pieces for a tokenizer, whose library encodes pieces not met before."""
    key = hash(json_text)
    if key not in PIECES:
        tokenizer = load_tokenizer(json_text)

        def encode_pieces(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
            found = [encoding.ids for encoding in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            return np.fromiter(chain.from_iterable(found), np.int32, int(lengths.sum())), lengths

        PIECES[key] = PieceIds(encode_pieces)
    return PIECES[key]


def write_shards(docs: DataFrame, tokenizer_path: str, path: str, end_id: int, shard_tokens: int = 1 << 20) -> DataFrame:
    """Encode ``docs`` (doc_id, text), end each document with ``end_id``, and write token shards.

    Documents lie in ascending doc_id order, those without an id first; a null text has only the end
    id. A shard ends with the document that fills it, so a longer document has a shard to itself.
    Other columns are ignored. ``path`` must not exist. Returns the written shards.
    """
    json_text = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer_path))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, part_start = TaskContext.get().partitionId(), 0
        for batch in small_batches(batches):
            ids, offsets = piece_ids(json_text.value).encode(batch.column("text"))
            ids = np.insert(ids, offsets[1:], end_id)
            ends = offsets[1:] + np.arange(1, len(offsets))
            sizes = np.diff(ends, prepend=0)
            shard_of = (ends - 1) // shard_tokens
            for rows in np.split(np.arange(len(ends)), np.flatnonzero(np.diff(shard_of)) + 1):
                if not len(rows):
                    continue
                own = ids[ends[rows[0]] - sizes[rows[0]] : ends[rows[-1]]]
                doc_ids = batch.column("doc_id").slice(rows[0], len(rows)).to_pylist()
                matrix = WaveletMatrix.build(own)
                shard = [part, part_start, len(own), doc_ids, sizes[rows].tolist(), matrix.planes, matrix.ranks]
                yield pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(shard, SHARD_TYPES)], SHARD_NAMES)
                part_start += len(own)

    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return write_table(ordered.mapInArrow(build, SHARD_DDL), path)


SHARD_NAMES = [column.split()[0] for column in SHARD_DDL.split(", ")]
SHARD_TYPES = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.binary()), pa.list_(pa.binary())]


def with_starts(shards: DataFrame) -> DataFrame:
    """Add ``start``, the number of ids in all earlier shards, from one total per written part."""
    totals = shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    return shards.join(F.broadcast(offsets), "part").withColumn("start", F.col("offset") + F.col("part_start")).drop("offset")


def read_documents(shards: DataFrame) -> DataFrame:
    """The documents of token shards: doc_id, start (ids before it in the corpus), and its ids as
    little-endian unsigned 32-bit integers (``tokens``, binary)."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch.itertuples():
                ids = WaveletMatrix(list(shard.planes), list(shard.ranks), shard.n_tokens).ids().astype("<u4")
                ends = np.cumsum(shard.doc_tokens)
                starts = ends - shard.doc_tokens
                tokens = [ids[a:b].tobytes() for a, b in zip(starts, ends)]
                doc_ids = pd.array(list(shard.doc_ids), dtype="Int64") if None in shard.doc_ids else shard.doc_ids
                yield pd.DataFrame({"doc_id": doc_ids, "start": shard.start + starts, "tokens": tokens})

    return with_starts(shards).mapInPandas(read, "doc_id bigint, start bigint, tokens binary")


def find_token(shards: DataFrame, token: int) -> DataFrame:
    """The places (``at``, counted over the whole corpus) where a token occurs, by rank and select."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch.itertuples():
                matrix = WaveletMatrix(list(shard.planes), list(shard.ranks), shard.n_tokens)
                places = [matrix.select(token, k) for k in range(matrix.rank(token, matrix.size))]
                yield pd.DataFrame({"at": np.array(places, np.int64) + shard.start})

    return with_starts(shards).select("start", "n_tokens", "planes", "ranks").mapInPandas(find, "at bigint")
