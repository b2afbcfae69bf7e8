"""Byte-pair encoding of a corpus through a pair occurrence index, and decoding.

A task lays the letters of all new words of a batch out in one array and maps each adjacent pair
that the vocabulary merges to the positions where it occurs. The active merges are applied from the
lowest rank up, each to all its positions at once; the pairs that a merge creates join the index.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from velostar.llm.common import small_batches
from velostar.llm.pieces import PieceIds, load_tokenizer, tokenizer_json

NO_MERGE = np.iinfo(np.int64).max
FIRST_SPECIAL = 0xE000
#: Text encoded at a time: a task's arrays take about twenty times as much memory.
BATCH_BYTES = 4 << 20
#: English letters, then perhaps punctuation: two words at most, whose bytes stand for themselves.
PLAIN = re.compile(r"([A-Za-z]+)([!-/:-@\[-`{-~]*)")


class PairIndexEncoder:
    """Encodes pieces of text as a word-end BPE vocabulary does."""

    def __init__(self, json_text: str):
        model = json.loads(json_text)["model"]
        self.tokenizer = load_tokenizer(json_text)
        self.vocab = model["vocab"]
        self.word_end = model["end_of_word_suffix"]
        pairs = [tuple(merge.split(" ")) if isinstance(merge, str) else tuple(merge) for merge in model["merges"]]
        made = {a + b: rank for rank, (a, b) in enumerate(pairs)}
        if len(made) < len(pairs) or any(made.get(part, -1) >= rank for rank, pair in enumerate(pairs) for part in pair):
            raise ValueError("each merge must make a new token from tokens of earlier merges")
        self.left = np.array([self.vocab[a] for a, _ in pairs], np.int64)
        self.right = np.array([self.vocab[b] for _, b in pairs], np.int64)
        self.product = np.array([self.vocab[a + b] for a, b in pairs], np.int64)
        keys = self._key(self.left, self.right)
        self.by_key = np.argsort(keys)
        self.keys = keys[self.by_key]
        added = self.tokenizer.get_added_tokens_decoder().items()
        self.special = {token.content: chr(FIRST_SPECIAL + n) for n, (_, token) in enumerate(added)}
        self.special_pattern = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        self.inner, self.last = np.zeros((2, FIRST_SPECIAL + len(added)), np.int64)
        for letter in (token for token in self.vocab if len(token) == 1):
            self.inner[ord(letter)] = self.vocab[letter]
            self.last[ord(letter)] = self.vocab[letter + self.word_end]
        self.last[FIRST_SPECIAL:] = [id for id, _ in added]

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left << 32) | right

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the merge of each pair, or NO_MERGE."""
        key = self._key(left, right)
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.by_key[at], NO_MERGE)

    def words(self, piece: str) -> list[str]:
        """The normalised words of a piece, in the vocabulary's byte alphabet."""
        if plain := PLAIN.fullmatch(piece):
            return [part for part in (plain[1].lower(), plain[2]) if part]
        normal = self.tokenizer.normalizer.normalize_str(piece)
        return [word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]

    def words_and_special_tokens(self, piece: str) -> list[str]:
        """As :meth:`words`, with each special token of the piece as one private letter."""
        units, at = [], 0
        for found in self.special_pattern.finditer(piece):
            units += [*self.words(piece[at : found.start()]), self.special[found.group()]]
            at = found.end()
        return units + self.words(piece[at:])

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in a row, and the number of ids of each piece."""
        split = [self.words_and_special_tokens(piece) if "<" in piece else self.words(piece) for piece in pieces]
        units = [unit for words in split for unit in words]
        lengths = np.fromiter(map(len, units), np.int64, len(units))
        letters = np.frombuffer("".join(units).encode("utf-32-le"), np.uint32)
        ends = np.cumsum(lengths)
        symbols = self.inner[letters]
        symbols[ends - 1] = self.last[letters[ends - 1]]
        n_units = np.fromiter(map(len, split), np.int64, len(split))
        piece_of = np.repeat(np.repeat(np.arange(len(pieces)), n_units), lengths)
        alive = self.merge(symbols, ends)
        return symbols[alive], np.bincount(piece_of[alive], minlength=len(pieces))

    def merge(self, symbols: np.ndarray, word_ends: np.ndarray) -> np.ndarray:
        """Apply all merges to ``symbols`` in place; returns which positions are left."""
        size = len(symbols)
        after, before = np.arange(1, size + 1), np.arange(-1, size - 1)
        after[word_ends - 1] = -1
        before[word_ends[word_ends < size]] = -1
        alive, merged = np.ones(size, bool), np.zeros(size, bool)
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def note(at: np.ndarray) -> None:
            """Enter the pairs that begin at these positions."""
            at = at[after[at] >= 0]
            rank = self.ranks(symbols[at], symbols[after[at]])
            at, rank = at[rank < NO_MERGE], rank[rank < NO_MERGE]
            if not len(at):
                return
            order = np.argsort(rank, kind="stable")
            at, rank = at[order], rank[order]
            cuts = np.flatnonzero(np.diff(rank)) + 1
            for r, positions in zip(rank[np.concatenate([[0], cuts])].tolist(), np.split(at, cuts)):
                if r not in index:
                    index[r] = []
                    heapq.heappush(active, r)
                index[r].append(positions)

        note(np.arange(size))
        while active:
            rank = heapq.heappop(active)
            lists = index.pop(rank)
            at = np.concatenate(lists)
            left, right = self.left[rank], self.right[rank]
            at = at[alive[at] & (symbols[at] == left) & (after[at] >= 0)]
            at = at[symbols[after[at]] == right]
            if left == right:
                at = self._without_overlaps(np.sort(at), after)
            if not len(at):
                continue
            gone = after[at]
            symbols[at] = self.product[rank]
            alive[gone] = False
            after[at] = after[gone]
            follows = after[at] >= 0
            before[after[at][follows]] = at[follows]
            earlier = before[at]
            merged[at] = True
            note(np.concatenate([at, earlier[(earlier >= 0) & ~merged[earlier]]]))
            merged[at] = False
        return alive

    @staticmethod
    def _without_overlaps(at: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Of pairs of equal symbols that overlap, as in aaa, every second from the left."""
        taken, used = [], -1
        for position in at.tolist():
            if position != used:
                taken.append(position)
                used = after[position]
        return np.array(taken, np.int64)


ENCODERS: dict[int, PieceIds] = {}


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Replace the ``text`` column of ``docs`` by ``ids``, the token ids of the whole text.

    The ids are those of the vocabulary file's own library, without added special tokens; special
    tokens spelt out in a text get their ids. A null or empty text has no ids. Other columns stay,
    except one named ids, which is replaced. The order of rows does not matter.
    """
    kept = [field for field in docs.schema.fields if field.name not in ("text", "ids")]
    schema = StructType([*kept, StructField("ids", ArrayType(IntegerType(), False), False)])
    json_text = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer_path))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(json_text.value)
        if key not in ENCODERS:
            ENCODERS[key] = PieceIds(PairIndexEncoder(json_text.value).encode_pieces)
        for batch in small_batches(batches, BATCH_BYTES):
            ids, offsets = ENCODERS[key].encode(batch.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), lists], [*(f.name for f in kept), "ids"])

    return docs.select(*[f.name for f in kept], "text").mapInArrow(encode_batches, schema)


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``decoded`` to rows with ``ids``: the text that the vocabulary's library gives back.

    That text is made of the vocabulary's tokens, word-end marks included, with spaces between.
    """
    kept = [field for field in encoded.schema.fields if field.name != "decoded"]
    schema = StructType([*kept, StructField("decoded", StringType())])
    json_text = encoded.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer_path))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(json_text.value)
        if tokenizer.decoder is not None:
            raise ValueError("only vocabularies without a decoder of their own can be decoded")
        tokens = pa.array([tokenizer.id_to_token(id) for id in range(tokenizer.get_vocab_size())])
        for batch in batches:
            ids = batch.column("ids")
            spelt = pa.ListArray.from_arrays(ids.offsets, tokens.take(ids.values))
            texts = pc.binary_join(spelt, " ")
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), texts], [*(f.name for f in kept), "decoded"])

    return encoded.select(*[f.name for f in kept]).mapInArrow(decode_batches, schema)
