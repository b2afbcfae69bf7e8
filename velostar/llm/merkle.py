"""Dataset manifest: a Merkle tree over every document, stored as postorder logs.

A leaf is the SHA-256 of one document's columns. Within a source, leaves stand in order of doc_id, and
each run of ARITY neighbours is hashed into one node of the next level until a single node is left. The
roots of all sources, in order of source, are hashed in the same way into the root of the dataset.

Nodes are written by builders that each take an aligned stretch of BLOCK nodes, so their subtrees never
overlap and a large source is spread over many tasks. A builder appends a node to its log as soon as the
node is complete, which is postorder. The place of a node in the log then follows from the sizes of the
subtrees before it: proofs read their siblings by position, and no links are stored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostar.llm.common import staged
from velostar.operators.keys import surrogate_keys

ARITY = 16
BLOCK_LEVELS = 2
BLOCK = ARITY**BLOCK_LEVELS
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
LOG_DDL = "tree bigint, block bigint, size bigint, log array<string>"
PATH_DDL = "tree bigint, index bigint, digest string, subroot string, path array<string>"
PROOF_DDL = "doc_id bigint, leaf string, subroot string, proof_sha256 string, folded_root string"


def hashed(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def height(size: int) -> int:
    """How many levels stand above ``size`` leaves."""
    levels = 0
    while size > 1:
        size, levels = -(-size // ARITY), levels + 1
    return levels


def position(size: int, levels: int, level: int, index: int) -> int:
    """Where the postorder log of ``size`` leaves holds the node number ``index`` of a level.

    Before it lie all nodes below it or to its left, and those above that the leaves to the left of its
    subtree complete.
    """
    leaves = min((index + 1) * ARITY**level, size)
    below = sum(-(-leaves // ARITY**k) for k in range(level))
    return below + index + sum(index // ARITY**k for k in range(1, levels - level + 1))


def postorder_log(leaves: list[str], levels: int) -> list[str]:
    """The leaves and all nodes above them, each written once its last child is."""
    log, runs = [], [[] for _ in range(levels + 1)]
    for n, node in enumerate(leaves, 1):
        for level, run in enumerate(runs):
            log.append(node)
            run.append(node)
            if level == levels or len(run) < ARITY and n < len(leaves):
                break
            node = hashed("".join(run))
            run.clear()
    return log


def log_levels(size: int) -> int:
    """The levels of a builder's log in a tree (or band of a tree) with ``size`` leaves."""
    return min(height(size), BLOCK_LEVELS)


def leaves_in(size: int, block: int) -> int:
    """The leaves that a tree of ``size`` leaves has in one block."""
    return min(size - block * BLOCK, BLOCK)


def sibling_paths(log: list[str], leaves: int, levels: int) -> list[list[str]]:
    """For each leaf of a log, the digests left and right of its path, level by level."""
    rows = []
    for level in range(levels):
        count = -(-leaves // ARITY**level)
        rows.append([log[position(leaves, levels, level, index)] for index in range(count)])
    paths = []
    for leaf in range(leaves):
        path, index = [], leaf
        for row in rows:
            first = index - index % ARITY
            path += ["".join(row[first:index]), "".join(row[index + 1 : first + ARITY])]
            index //= ARITY
        paths.append(path)
    return paths


def fold(leaf: str, path: list[str]) -> str:
    """The root that a leaf has with these siblings."""
    return reduce(lambda node, level: hashed(path[level] + node + path[level + 1]), range(0, len(path), 2), leaf)


def leaf_digest(columns: tuple[str, ...] = LEAF_COLUMNS) -> Column:
    """SHA-256 of a row's values, each written with its length in bytes, so that no two rows read alike."""
    values = [F.col(f"`{name}`").cast("string") for name in columns]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def build_logs(nodes: DataFrame, name: str) -> list[DataFrame]:
    """Hash the leaves of many trees (tree, size, index, digest) together, a band of levels at a time.

    The roots of a band's logs are the leaves of the next band. Returns one table of logs per band; a
    tree with at most BLOCK leaves in a band ends there.
    """

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("index")
        size = int(rows["size"].iloc[0])
        log = postorder_log(rows["digest"].tolist(), log_levels(size))
        return pd.DataFrame({"tree": rows["tree"].iloc[:1], "block": rows["index"].iloc[:1] // BLOCK, "size": size, "log": [log]})

    bands = []
    while True:
        logs = staged(nodes.groupBy("tree", F.floor(F.col("index") / BLOCK).alias("part")).applyInPandas(build, LOG_DDL), name)
        bands.append(logs)
        if (logs.agg(F.max("size")).first()[0] or 0) <= BLOCK:
            return bands
        nodes = logs.where(F.col("size") > BLOCK).select(
            "tree", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("index"), F.element_at("log", -1).alias("digest")
        )


def roots(bands: list[DataFrame]) -> DataFrame:
    """The root of each tree: the last node of its only log in its last band."""
    last = [logs.where(F.col("size") <= BLOCK).select("tree", F.element_at("log", -1).alias("digest")) for logs in bands]
    return reduce(DataFrame.unionByName, last)


def with_paths(logs: DataFrame) -> DataFrame:
    """Each leaf of each log, with its path to the root of the dataset."""

    def extend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for tree, block, size, log, subroot, above in batch[["tree", "block", "size", "log", "subroot", "path"]].itertuples(index=False):
                leaves, levels = leaves_in(size, block), log_levels(size)
                for i, own in enumerate(sibling_paths(log, leaves, levels)):
                    rows.append((tree, block * BLOCK + i, log[position(leaves, levels, 0, i)], subroot, own + list(above)))
            yield pd.DataFrame(rows, columns=["tree", "index", "digest", "subroot", "path"])

    return logs.mapInPandas(extend, PATH_DDL)


def logs_with_paths(bands: list[DataFrame], above: DataFrame) -> DataFrame:
    """The logs of the lowest band, each with the path from its root to the root of the dataset.

    ``above`` has that path for the root of each tree (tree, subroot, path).
    """
    found = None
    for logs in reversed(bands):
        reached = logs.where(F.col("size") <= BLOCK).join(above, "tree")
        if found is not None:
            inner = with_paths(found).select("tree", F.col("index").alias("block"), "subroot", "path")
            reached = reached.unionByName(logs.where(F.col("size") > BLOCK).join(inner, ["tree", "block"]))
        found = reached
    return found


@dataclass(frozen=True)
class Manifest:
    """The written tree: where each document's leaf stands, the logs of all nodes, and the root."""

    leaves: DataFrame
    source_logs: list[DataFrame]
    root_logs: list[DataFrame]
    root: str | None


def write_manifest(docs: DataFrame) -> Manifest:
    """Hash every row of ``docs`` into one tree, written to the cluster's shared folder.

    ``docs`` has the columns LEAF_COLUMNS; others are ignored. Null values have a mark of their own, and
    rows without a source form the first source. Rows that repeat an id stand in order of their digests;
    rows equal in all columns are leaves of their own. An empty table has no root (None).
    """
    digests = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("source").cast("string").alias("source"), leaf_digest().alias("digest"), F.monotonically_increasing_id().alias("row")
    )
    numbered = surrogate_keys(staged(digests, "manifest-digests"), ["source", "doc_id", "digest", "row"], "number")
    sizes = numbered.groupBy("source").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("size"))
    sources = surrogate_keys(sizes, ["source"], "tree").withColumnRenamed("source", "name")
    leaves = staged(
        numbered.join(sources, F.col("source").eqNullSafe(F.col("name"))).select("doc_id", "digest", "tree", "size", (F.col("number") - F.col("first")).alias("index")),
        "manifest-leaves",
    )
    source_logs = build_logs(leaves, "manifest-logs")
    subroots = roots(source_logs)
    n_sources = subroots.count()
    root_logs = build_logs(
        subroots.select(F.lit(0).cast("bigint").alias("tree"), F.lit(n_sources).cast("bigint").alias("size"), (F.col("tree") - 1).alias("index"), "digest"), "manifest-root"
    )
    root = roots(root_logs).first()
    return Manifest(leaves, source_logs, root_logs, root and root["digest"])


def verify(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Check the present rows of ``docs`` against a manifest written earlier.

    Returns one row per document of the manifest: doc_id, its leaf, the subroot of its source, the root,
    the digest of its proof (all siblings up to the root, left to right, level by level), the root that
    its present row gives with these siblings, and whether that is the root. A document that is gone has
    no folded root and is not verified. Rows are matched by doc_id; where an id repeats, a leaf is
    verified if any row of that id still has its digest, and is otherwise compared with the one that has
    the smallest digest.
    """
    now = docs.select(F.col("doc_id").cast("bigint").alias("id"), leaf_digest().alias("now"))
    same = now.select("id", F.col("now").alias("same")).distinct()
    any_row = now.groupBy(F.col("id").alias("any_id")).agg(F.min("now").alias("now"))
    leaves = (
        manifest.leaves.join(same, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("same")), "left")
        .join(any_row, F.col("doc_id").eqNullSafe(F.col("any_id")), "left")
        .select("doc_id", "tree", "index", "digest", F.coalesce("same", "now").alias("now"))
    )
    # The tree over the sources stands above every source; its own root has nothing above.
    top = roots(manifest.root_logs).select("tree", F.lit("").alias("subroot"), F.array().cast("array<string>").alias("path"))
    over_sources = with_paths(logs_with_paths(manifest.root_logs, top))
    above = over_sources.select((F.col("index") + 1).alias("tree"), F.col("digest").alias("subroot"), "path")
    logs = logs_with_paths(manifest.source_logs, above)

    def prove(leaves: pd.DataFrame, logs: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(leaves):
            block, size, log, subroot, above = logs[["block", "size", "log", "subroot", "path"]].iloc[0]
            paths = sibling_paths(log, leaves_in(size, block), log_levels(size))
            for doc_id, index, leaf, now in leaves[["doc_id", "index", "digest", "now"]].itertuples(index=False):
                path = paths[index % BLOCK] + list(above)
                rows.append((doc_id, leaf, subroot, hashed("".join(path)), fold(now, path) if now else None))
        return pd.DataFrame(rows, columns=["doc_id", "leaf", "subroot", "proof_sha256", "folded_root"]).astype({"doc_id": "Int64"})

    by_log = leaves.groupBy("tree", F.floor(F.col("index") / BLOCK).alias("part"))
    proved = by_log.cogroup(logs.groupBy("tree", F.col("block").alias("part"))).applyInPandas(prove, PROOF_DDL)
    root = F.lit(manifest.root).cast("string")
    return proved.select("doc_id", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root", F.coalesce(F.col("folded_root") == root, F.lit(False)).alias("verified"))
