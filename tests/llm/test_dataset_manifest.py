"""Manifest proofs against a plain Merkle tree, on rows made up here."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tillstar.llm.dataset_manifest import missing_nodes, prove_rows, with_proof_hash

DOCS = "doc_id bigint, source string, lang string, n_chars bigint, text string, leaf string, position string"


def digest(*parts) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(values) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_proofs(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and each node's siblings before and after it, level by level."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, k in zip(proofs, at):
            run = k // 3 * 3
            proof.append(("".join(nodes[run:k]), "".join(nodes[k + 1:run + 3])))
        at = [k // 3 for k in at]
        nodes = [digest(*nodes[k:k + 3]) for k in range(0, len(nodes), 3)]
    return nodes[0], proofs


def expected(rows: list[tuple], changed) -> list[tuple]:
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf_of(row[:5]), row))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted(groups[s], key=lambda r: r[:3]) for s in order}
    built = {s: plain_proofs([r[2] for r in trees[s]]) for s in order}
    root, above = plain_proofs([built[s][0] for s in order])
    found = []
    for s, top in zip(order, above):
        for (_, _, leaf, row), proof in zip(trees[s], built[s][1]):
            node = leaf_of(changed(row)[:5])
            for before, after in [*proof, *top]:
                node = digest(before, node, after)
            siblings = digest(*(b + a for b, a in [*proof, *top]))
            found.append((row[0], leaf, built[s][0], root, siblings, node, node == root))
    return sorted(found, key=str)


@pytest.mark.parametrize("large", [0, 9000])
def test_proofs_match_a_plain_tree(spark, large):
    rows = [(k, "hot", "en", 3, f"text {k}\n") for k in range(large)]
    rows += [(k, f"s{k % 5}", None, None, f"é{k}\nb" if k % 3 else None) for k in range(40)]
    rows += [(7, None, "en", 1, "no source"), (None, "s1", "en", 1, "no id"), (None, "s1", "en", 1, "\n"), (3, "s3", "", 0, ""), (3, "s3", "", 0, ""), (99, "alone", "en", 0, "x" * 70000)]
    rows = [(*row, "clash", "clash") for row in rows]
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    drop = lambda row: (*row[:4], row[4].replace("\n", "") if row[4] else row[4])
    got = with_proof_hash(prove_rows(docs, {"text": F.replace("text", F.lit("\n"), F.lit(""))})).collect()
    assert sorted(map(tuple, got), key=str) == expected(rows, drop)
    assert {r.verified for r in got} == {True, False}


def test_one_row_and_none(spark):
    one = spark.createDataFrame([(1, "a", "en", 1, "x", "", "")], DOCS)
    assert prove_rows(one).select("verified", F.col("leaf") == F.col("root"), F.size("proof")).first() == (True, True, 0)
    assert prove_rows(one.filter("doc_id = 2")).count() == 0


def test_a_partition_fetches_no_node_that_its_own_determine():
    assert missing_nodes(set(range(9)), 9) == []
    assert missing_nodes({0, 1, 2}, 9) == [(1, 1), (1, 2)]
    assert missing_nodes({3, 5}, 10) == [(0, 4), (1, 0), (1, 2), (2, 1)]
