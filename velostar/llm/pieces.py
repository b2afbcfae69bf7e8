"""Token ids of many texts at once, worked out once per distinct white-space separated piece.

Neither the normaliser nor the split pattern of a word-level BPE vocabulary looks across ASCII white
space, so a text's ids are those of its pieces in a row. Texts repeat their pieces all the time;
a table of the pieces met so far turns most of the work into lookups.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

MAX_PIECES = 800_000
#: Pieces whose ids are looked up at a time, to keep intermediate arrays small.
GATHERED = 500_000


def tokenizer_json(path: str) -> str:
    """The text of a tokenizer file, read once by the driver and sent along with the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def load_tokenizer(json_text: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(json_text)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class PieceIds:
    """Ids of texts through a table of pieces, which starts afresh when it holds MAX_PIECES."""

    def __init__(self, encode_pieces: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        """``encode_pieces`` gives the ids of all pieces in a row, and how many each piece has."""
        self.encode_pieces = encode_pieces
        self._clear()

    def _clear(self) -> None:
        self.slots: dict[str, int] = {}
        self.ids = np.empty(0, np.int32)
        self.lengths = np.empty(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and the offsets at which each text begins (and the last ends)."""
        if len(self.slots) > MAX_PIECES:
            self._clear()
        texts = texts.fill_null("")
        # The vocabulary has lower case only, but special tokens are told apart by case.
        split = pc.ascii_split_whitespace(pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts)))
        found = split.flatten().dictionary_encode()
        pieces = found.dictionary.to_pylist()
        fresh = [piece for piece in pieces if piece not in self.slots]
        if fresh:
            self.slots.update(zip(fresh, range(len(self.slots), len(self.slots) + len(fresh))))
            ids, lengths = self.encode_pieces(fresh)
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
            self.lengths = np.concatenate([self.lengths, lengths])
        slots = np.fromiter(map(self.slots.__getitem__, pieces), np.int32, len(pieces))
        at = slots[found.indices.to_numpy()]
        n_pieces = pc.list_value_length(split).to_numpy()
        del split, found, pieces
        starts = np.cumsum(self.lengths) - self.lengths
        ends = np.concatenate([[0], np.cumsum(self.lengths[at])])
        ids = np.empty(ends[-1], np.int32)
        for first in range(0, len(at), GATHERED):
            some = at[first : first + GATHERED]
            own = ends[first : first + len(some) + 1]
            ids[own[0] : own[-1]] = self.ids[np.arange(own[0], own[-1]) + np.repeat(starts[some] - own[:-1], self.lengths[some])]
        return ids, ends[np.concatenate([[0], np.cumsum(n_pieces)])]
