"""Periodic passages: stretches of words that repeat a short unit over and over.

A run is a stretch with smallest period p that no neighbouring word extends. Every run of at least two
periods is found from its Lyndon root: for each word, the longest Lyndon word that begins there (in the
order of the words, and in the reverse order) is a candidate for the repeated unit, and the candidate is
extended to both sides for as long as the text agrees with itself one period on. How far it agrees comes
from suffix trees of the text and of its reversal, built in one pass each (Ukkonen): two places agree for
as many words as the lowest common ancestor of their leaves is deep, which is the least depth between
the two leaves on a tour of the tree.

Trees are built only for stretches in which every three words come again nearby. A run of four periods
or more has that everywhere but in its last period, so no such run is lost, while ordinary prose has
next to no such stretches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from velostar.llm.common import small_batches, split_words

MIN_WORDS = 6
MIN_PERIODS = 4
RUNS_DDL = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class SuffixTree:
    """The suffix tree of a list of positive numbers, and how far any two suffixes agree."""

    def __init__(self, text: list[int]):
        # 0 ends the text: it occurs once and comes before every word.
        text = [*text, 0]
        self.size = len(text)
        self.symbols = max(text) + 1
        self._build(text)

    def _build(self, text: list[int]) -> None:
        size, symbols = self.size, self.symbols
        starts, ends, links, children = [0], [0], [0], {}
        node = edge = length = waiting = 0
        for i, symbol in enumerate(text):
            waiting += 1
            unlinked = 0
            while waiting:
                if not length:
                    edge = i
                key = node * symbols + text[edge]
                child = children.get(key)
                if child is None:
                    children[key] = len(starts)
                    starts.append(i)
                    ends.append(size)
                    links.append(0)
                    links[unlinked] = node
                    unlinked = 0
                else:
                    start = starts[child]
                    whole = ends[child] - start
                    if length >= whole:
                        edge += whole
                        length -= whole
                        node = child
                        continue
                    if text[start + length] == symbol:
                        links[unlinked] = node
                        length += 1
                        break
                    split = len(starts)
                    children[key] = split
                    children[split * symbols + symbol] = split + 1
                    children[split * symbols + text[start + length]] = child
                    starts += [start, i]
                    ends += [start + length, size]
                    links += [0, 0]
                    starts[child] = start + length
                    links[unlinked] = split
                    unlinked = split
                links[0] = 0
                waiting -= 1
                if node:
                    node = links[node]
                elif length:
                    length -= 1
                    edge = i - waiting + 1
            links[0] = 0
        keys = np.fromiter(children.keys(), np.int64, len(children))
        self.children = np.fromiter(children.values(), np.int64, len(children))
        self.parents, self.first = np.divmod(keys, symbols)
        self.lengths = np.array(ends) - np.array(starts)
        self.parent_of = np.zeros(len(starts), np.int64)
        self.parent_of[self.children] = self.parents

    def tour(self, reverse: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes in order, and the least depth of the tour between each and the next.

        With ``reverse``, words compare the other way round; the end still comes before all of them.
        """
        first = -self.first % self.symbols if reverse else self.first
        order = np.lexsort((-first, self.parents))
        children = self.children[order].tolist()
        bounds = np.searchsorted(self.parents[order], np.arange(len(self.lengths) + 1)).tolist()
        lengths, parents = self.lengths.tolist(), self.parent_of.tolist()
        leaf_depths, between, least = [], [], 0
        depths = [0] * len(lengths)
        stack = [0]
        while stack:
            node = stack.pop()
            # A node is taken up right after the tour has come back to its parent.
            above = depths[parents[node]]
            if above < least:
                least = above
            depth = depths[node] = above + lengths[node]
            low, high = bounds[node], bounds[node + 1]
            if low == high:
                between.append(least)
                leaf_depths.append(depth)
                least = depth
            else:
                stack += children[low:high]
        return self.size - np.array(leaf_depths), np.array(between[1:], np.int64)


class Agreement:
    """For how many words two places of a text agree, answered in constant time."""

    def __init__(self, suffixes: np.ndarray, between: np.ndarray):
        self.rank = np.empty(len(suffixes), np.int64)
        self.rank[suffixes] = np.arange(len(suffixes))
        self.least = [between.astype(np.int32)]
        while (step := 1 << (len(self.least) - 1)) * 2 <= len(between):
            self.least.append(np.minimum(self.least[-1][:-step], self.least[-1][step:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        low, high = np.minimum(self.rank[a], self.rank[b]), np.maximum(self.rank[a], self.rank[b])
        level = np.frexp(high - low)[1] - 1
        found = np.empty(len(low), np.int64)
        for k in np.unique(level):
            own = level == k
            found[own] = np.minimum(self.least[k][low[own]], self.least[k][high[own] - (1 << int(k))])
        return found


def lyndon_lengths(rank: list[int]) -> np.ndarray:
    """Length of the longest Lyndon word at each place: up to the next suffix that comes before its own."""
    lengths, later = np.zeros(len(rank), np.int64), []
    for i in range(len(rank) - 1, -1, -1):
        while later and rank[later[-1]] > rank[i]:
            later.pop()
        lengths[i] = (later[-1] if later else len(rank)) - i
        later.append(i)
    return lengths


def find_runs(text: np.ndarray, min_periods: int = MIN_PERIODS, min_words: int = MIN_WORDS) -> np.ndarray:
    """All runs (start, length, period) of a text of small positive numbers, in order."""
    n = len(text)
    tree = SuffixTree(text.tolist())
    suffixes, between = tree.tour()
    forward = Agreement(suffixes, between)
    reverse_rank = np.empty(n + 1, np.int64)
    reverse_rank[tree.tour(reverse=True)[0]] = np.arange(n + 1)
    del tree
    backward = Agreement(*SuffixTree(text[::-1].tolist()).tour())
    found = []
    for rank in (forward.rank, reverse_rank):
        at = np.arange(n)
        period = lyndon_lengths(rank.tolist())[:n]
        inside = at + period < n
        at, period = at[inside], period[inside]
        right = forward(at, at + period)
        # Word i is suffix n - 1 - i of the reversal, so the words before i begin at suffix n - i.
        left = np.zeros(len(at), np.int64)
        left[at > 0] = backward(n - at[at > 0], (n - at - period)[at > 0])
        runs = np.stack([at - left, left + period + right, period], axis=1)
        found.append(runs[runs[:, 1] >= np.maximum(min_words, min_periods * period)])
    return np.unique(np.concatenate(found), axis=0)


def stretches(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First places and ends of the stretches in which ``mask`` holds."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def repetitive_stretches(words: np.ndarray, doc_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of four periods can begin: bounds of stretches in which all three words come again soon.

    In a run of period p, the three words at each place but the last p + 2 come again within p words, and
    there are at least 3p - 2 such places in a row. Stretches are narrowed until this can hold throughout.
    """
    n = len(words) - 2
    if n < 1:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    mixed = np.zeros(n, np.uint64)
    for part in (doc_of[:n], words[:n], words[1:-1], words[2:]):
        mixed = (mixed ^ part.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    order = np.argsort(mixed, kind="stable")
    again = np.full(n, n, np.int64)
    same = mixed[order[:-1]] == mixed[order[1:]]
    again[order[:-1][same]] = np.diff(order)[same]
    near = (again < n) & (doc_of[:n] == doc_of[2:])
    while True:
        first, end = stretches(near)
        length = end - first
        most = np.repeat((length + 2) // 3, length)
        at = np.flatnonzero(near)
        kept = at[again[at] <= most]
        if len(kept) == len(at):
            return first, end
        near = np.zeros(n, bool)
        near[kept] = True


def runs_of_texts(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of many texts in a row (text i has the words from starts[i] to starts[i + 1]).

    Returns the text of each run, and its start in the text, length and period.
    """
    doc_of = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    owners, runs = [np.empty(0, np.int64)], [np.empty((0, 3), np.int64)]
    for first, end in zip(*repetitive_stretches(words, doc_of)):
        doc = doc_of[first]
        # The rest of the last period, and one word more to see where the run stops.
        last = min(end + 3 + (end - first + 2) // 3, starts[doc + 1])
        found = find_runs(np.unique(words[first:last], return_inverse=True)[1] + 1)
        found = found[found[:, 0] < end - first]
        found[:, 0] += first - starts[doc]
        owners.append(np.full(len(found), doc))
        runs.append(found)
    return np.concatenate(owners), np.concatenate(runs)


def with_periodic_runs(docs: DataFrame) -> DataFrame:
    """Add all periodic runs of each text, and the text without their repetitions, to ``docs``.

    Words are separated by ASCII white space and numbered from 0. ``runs`` has the start, length and
    period of every run with at least six words and four periods, by start, then period. ``collapsed``
    has the words of the text, joined by single spaces, without those that come after the first period
    of a run. A null or empty text has no runs and collapses to an empty one; columns named runs or
    collapsed are replaced. Each text is handled whole, in one task, and texts are never shuffled; the
    trees take some hundred bytes per word of the longest repetitive stretch.
    """
    kept = [field for field in docs.schema.fields if field.name not in ("runs", "collapsed")]
    schema = StructType([*kept, *StructType.fromDDL(RUNS_DDL).fields])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 4 << 20):
            words, starts = split_words(batch.column("text"))
            owners, runs = runs_of_texts(words.dictionary_encode().indices.to_numpy(), starts)
            stay = np.ones(len(words), bool)
            for doc, (start, length, period) in zip(owners, runs):
                stay[starts[doc] + start + period : starts[doc] + start + length] = False
            left = np.concatenate([[0], np.cumsum(stay)])[starts]
            collapsed = pc.binary_join(pa.ListArray.from_arrays(left.astype(np.int32), words.filter(pa.array(stay))), " ")
            found = pa.StructArray.from_arrays([pa.array(part) for part in runs.T], fields=list(RUN_TYPE))
            listed = pa.ListArray.from_arrays(np.searchsorted(owners, np.arange(len(starts))).astype(np.int32), found)
            columns = [*(batch.column(field.name) for field in kept), listed, collapsed]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.mapInArrow(find, schema)
