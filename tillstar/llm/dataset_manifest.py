"""A Merkle manifest of a dataset, and a proof for every one of its rows.

The rows of each source, by id, are the leaves of a tree in which up to three
consecutive nodes share a parent; the roots of the sources are the leaves of
one more tree, whose root stands for the whole dataset. Whoever knows that
root can check a row with the few nodes of its proof.

Proofs for all rows are made together (an octopus multiproof). Leaves are
dealt into partitions of whole subtrees, about ``PARTITION_LEAVES`` each. A
partition works out the fewest nodes that its own leaves do not determine,
fetches these once, derives all shared nodes itself and reads every row's
proof from them. Only nodes above the subtrees are ever stored or moved.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.ordering import global_row_number
from tillstar.session import new_run_id, shared_path

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
ARITY = 3
#: Leaves below this many levels always stay together.
SUBTREE_LEVELS = 6
PARTITION_LEAVES = ARITY ** 8
_SUBTREE = ARITY ** SUBTREE_LEVELS
#: The tree whose leaves are the roots of the sources; theirs count from 1.
_TOP = 0
_NODE = "tree bigint, level int, place bigint, size bigint, node string"


def record_hash(columns: Sequence[Column]) -> Column:
    """SHA-256 of a record: each value's length in bytes, a colon and the value, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts)), 256)


def root_from(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to: at each level, the hash of the siblings before it, itself and those after it."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def _parents(nodes: list[str]) -> list[str]:
    return [sha256("".join(nodes[k:k + ARITY]).encode()).hexdigest() for k in range(0, len(nodes), ARITY)]


def missing_nodes(known: set[int], size: int) -> list[tuple[int, int]]:
    """The fewest (level, place) that with the ``known`` ones of ``size`` nodes determine the proofs of all of these."""
    found, level = [], 0
    while size > 1:
        runs = {place // ARITY for place in known}
        found += [(level, k) for run in sorted(runs) for k in range(run * ARITY, min(size, (run + 1) * ARITY)) if k not in known]
        known, size, level = runs, -(-size // ARITY), level + 1
    return found


def climb(first: int, nodes: list[str], size: int, fetched: Mapping[tuple[int, int], str]) -> tuple[list[tuple[int, list[str]]], str]:
    """All levels above consecutive nodes, each as its first place and its nodes in whole runs, and the root."""
    levels = []
    while size > 1:
        start, end = first // ARITY * ARITY, first + len(nodes)
        stop = min(size, -(-end // ARITY) * ARITY)
        nodes = [fetched[len(levels), k] for k in range(start, first)] + nodes + [fetched[len(levels), k] for k in range(end, stop)]
        levels.append((start, nodes))
        first, nodes, size = start // ARITY, _parents(nodes), -(-size // ARITY)
    return levels, nodes[0]


def _subtree_roots(leaves: DataFrame) -> DataFrame:
    """The root of each subtree of leaves, or of a whole tree that is no larger."""
    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        nodes, size, level = table["leaf"].to_pylist(), table["size"][0].as_py(), 0
        while size > 1 and level < SUBTREE_LEVELS:
            nodes, size, level = _parents(nodes), -(-size // ARITY), level + 1
        place = table["place"][0].as_py() // ARITY ** level
        return pa.table({"tree": [table["tree"][0].as_py()], "level": pa.array([level], pa.int32()), "place": [place], "size": [size], "node": nodes})

    return leaves.groupBy("tree", F.expr(f"place div {_SUBTREE}").alias("subtree")).applyInArrow(build, _NODE)


def _grow(nodes: DataFrame) -> DataFrame:
    """The given nodes of trees, one level of each, and all nodes above them."""
    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        tree, level, first, size = (table[c][0].as_py() for c in ("tree", "level", "place", "size"))
        nodes, found = table["node"].to_pylist(), []
        for _ in range(SUBTREE_LEVELS):
            if size == 1:
                break
            nodes, level, first, size = _parents(nodes), level + 1, first // ARITY, -(-size // ARITY)
            found += [(tree, level, first + k, size, node) for k, node in enumerate(nodes)]
        columns = list(zip(*found))
        return pa.table({n: pa.array(c, t) for n, c, t in zip(("tree", "level", "place", "size", "node"), columns,
                                                               (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.string()))})

    every, below = nodes, nodes.filter("size > 1")
    while not below.isEmpty():
        top = below.agg(F.max("level")).first()[0] + SUBTREE_LEVELS
        grown = below.groupBy("tree", F.expr(f"place div {_SUBTREE}").alias("subtree")).applyInArrow(build, _NODE).checkpoint()
        every, below = every.unionByName(grown), grown.filter((F.col("size") > 1) & (F.col("level") == top))
    return every


def _requests(subtrees: DataFrame, sources: int) -> DataFrame:
    """For each partition, the coordinates of the nodes it has to fetch."""
    def ask(table: pa.Table) -> pa.Table:
        known, trees = {}, {}
        for tree, level, place, size in zip(*(table[c].to_pylist() for c in ("tree", "level", "place", "size"))):
            known.setdefault(tree, set()).add(place)
            trees[tree] = level, size
        found = [(tree, trees[tree][0] + level, place) for tree, places in known.items() for level, place in missing_nodes(places, trees[tree][1])]
        found += [(_TOP, *at) for at in missing_nodes({tree - 1 for tree in known}, sources)]
        tree, level, place = zip(*found) if found else ((), (), ())
        return pa.table({"part": pa.array([table["part"][0].as_py()] * len(tree), pa.int64()), "tree": pa.array(tree, pa.int64()),
                         "level": pa.array(level, pa.int32()), "place": pa.array(place, pa.int64())})

    return subtrees.groupBy("part").applyInArrow(ask, "part bigint, tree bigint, level int, place bigint")


def _expand(sources: int):
    """Turns a partition's leaves and the nodes it fetched into proofs."""
    def expand(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
        leaves = leaves.sort_by([("tree", "ascending"), ("place", "ascending")])
        nodes: dict[int, dict] = {}
        for tree, level, place, node in zip(*(fetched[c].to_pylist() for c in ("tree", "level", "place", "node"))):
            nodes.setdefault(tree, {})[level, place] = node
        tree, place, size = (leaves[c].to_numpy() for c in ("tree", "place", "size"))
        hashes, starts = leaves["leaf"].to_pylist(), np.flatnonzero(np.diff(tree, prepend=-1)).tolist()
        climbed = [climb(int(place[a]), hashes[a:b], int(size[a]), nodes.get(int(tree[a]), {})) for a, b in zip(starts, [*starts[1:], len(hashes)])]
        top, root = climb(int(tree[0]) - 1, [subroot for _, subroot in climbed], sources, nodes.get(_TOP, {}))
        before, after, bounds, subroots = [], [], [0], []
        for k, (a, b) in enumerate(zip(starts, [*starts[1:], len(hashes)])):
            for row in range(a, b):
                for levels, at in ((climbed[k][0], int(place[row])), (top, int(tree[row]) - 1)):
                    for first, level in levels:
                        run = (at - first) // ARITY * ARITY
                        before.append("".join(level[run:at - first]))
                        after.append("".join(level[at - first + 1:run + ARITY]))
                        at //= ARITY
                bounds.append(len(before))
            subroots += [climbed[k][1]] * (b - a)
        proof = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"]))
        return pa.table({"doc_id": leaves["doc_id"], "leaf": leaves["leaf"], "received": leaves["received"], "subroot": subroots,
                         "root": [root] * len(hashes), "proof": proof})
    return expand


def prove_rows(docs: DataFrame, received: Mapping[str, Column] | None = None, columns: Sequence[str] = LEAF_COLUMNS) -> DataFrame:
    """A manifest over ``columns`` of all rows, and whether each row as received agrees with it.

    ``columns`` start with the id and the source. ``received`` gives the values
    that arrived where they may differ from the rows' own. Returns doc_id,
    leaf, received (both record hashes), subroot (of the row's source), root,
    proof (for each level the siblings before and after), folded_root (what the
    received row leads to) and verified. Null ids come first in their source,
    rows with one id are ordered by their hash, and repeated rows are leaves of
    their own; a null source is a source of its own and comes first. Other
    columns are ignored, whatever their names. Without rows there is no root.
    """
    spark, folder = docs.sparkSession, shared_path(docs.sparkSession, "manifest", new_run_id())
    values = {c: F.col(c) for c in columns} | dict(received or {})
    (docs.select(F.col(columns[0]).cast("bigint").alias("doc_id"), F.col(columns[1]).cast("string").alias("source"),
                 record_hash([F.col(c) for c in columns]).alias("leaf"), record_hash([values[c] for c in columns]).alias("received"))
     .write.parquet(f"{folder}/hashes"))
    rows = spark.read.parquet(f"{folder}/hashes")
    global_row_number(rows, ["source", "doc_id", "leaf", "received"], "position").write.parquet(f"{folder}/ordered")
    ordered = spark.read.parquet(f"{folder}/ordered")
    sources = ordered.groupBy("source").agg(F.min("position").alias("first"), F.count("*").alias("size")).checkpoint()
    trees = global_row_number(sources, ["first"], "tree").withColumnRenamed("source", "of")
    n_sources = sources.count()

    place = F.col("position") - F.col("first")
    # A subtree belongs to the partition in which it starts.
    part = F.expr(f"(position - (position - first) % {_SUBTREE}) div {PARTITION_LEAVES}")
    (ordered.join(trees, F.col("source").eqNullSafe(F.col("of")))
     .select("doc_id", "leaf", "received", F.col("tree").cast("bigint").alias("tree"), place.cast("bigint").alias("place"), "size", part.alias("part"))
     .write.parquet(f"{folder}/leaves"))
    leaves = spark.read.parquet(f"{folder}/leaves")

    subtrees = _subtree_roots(leaves).checkpoint()
    nodes = _grow(subtrees)
    roots = nodes.filter("size = 1").select(F.lit(_TOP).cast("bigint").alias("tree"), F.lit(0).alias("level"),
                                            (F.col("tree") - 1).alias("place"), F.lit(n_sources).cast("bigint").alias("size"), "node")
    nodes = nodes.unionByName(_grow(roots.checkpoint()))
    starts = leaves.filter(f"place % {_SUBTREE} = 0").select("tree", F.expr(f"place div {_SUBTREE}").alias("place"), "part")
    fetched = _requests(subtrees.join(starts, ["tree", "place"]), n_sources).join(nodes.drop("size"), ["tree", "level", "place"])
    proofs = leaves.groupBy("part").cogroup(fetched.groupBy("part")).applyInArrow(
        _expand(n_sources), "doc_id bigint, leaf string, received string, subroot string, root string, proof array<struct<before: string, after: string>>")
    return (proofs.withColumn("folded_root", root_from(F.col("received"), F.col("proof")))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def with_proof_hash(proofs: DataFrame) -> DataFrame:
    """The rows with one hash in place of each proof."""
    siblings = F.array_join(F.transform("proof", lambda level: F.concat(level["before"], level["after"])), "")
    return proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", "verified")
