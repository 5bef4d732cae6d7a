"""Periodic runs against a search of every period, on words made up here."""

import random
from hashlib import sha256

import numpy as np
import pytest

from tillstar.llm.repeated_runs import find_runs, lyndon_array, periodic_runs, run_digests


def plain_lyndon(w: list[int]) -> list[int]:
    is_lyndon = lambda u: all(u < u[k:] for k in range(1, len(u)))
    return [max(j - i for j in range(i + 1, len(w) + 1) if is_lyndon(w[i:j])) for i in range(len(w))]


def plain_runs(w: list) -> list[tuple[int, int, int]]:
    """Every longest stretch of at least six words and four periods, with its smallest period."""
    found, n = {}, len(w)
    for p in range(1, n // 4 + 1):
        start = 0
        for k in range(n - p + 1):
            if k == n - p or w[k] != w[k + p]:
                if k + p - start >= max(6, 4 * p) and not any(found.get(q, set()) & {(start, k + p - start)} for q in range(1, p) if p % q == 0):
                    found.setdefault(p, set()).add((start, k + p - start))
                start = k + 1
    return sorted(((s, length, p) for p, runs in found.items() for s, length in runs), key=lambda r: (r[0], r[2]))


def repetitive(rnd: random.Random, letters) -> list:
    words = []
    for _ in range(rnd.randint(1, 6)):
        words += [rnd.choice(letters) for _ in range(rnd.randint(1, 6))] * rnd.randint(1, 9)
    return words


def test_lyndon_arrays_and_runs_match_plain_ones():
    rnd = random.Random(4)
    for _ in range(800):
        w = [rnd.randrange(rnd.randint(1, 4)) for _ in range(rnd.randint(1, 20))]
        assert lyndon_array(w) == plain_lyndon(w)
        w = repetitive(rnd, range(3))
        assert periodic_runs(np.array(w)) == plain_runs(w)


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(9)
    texts = [rnd.choice((" ", "\n", " \t")).join(repetitive(rnd, ["ab", "Ab", "é", "c", "a", "b\x00"])) for _ in range(150)]
    texts += [None, "", " \n ", "one", "x " * 40000, "a b " * 3, "a b " * 4, "same " * 5, "same " * 6, " ".join(str(k) for k in range(30000)) + " tail" * 7]
    return [(k, text, "clash", "clash") for k, text in enumerate(texts)] + [(None, "w " * 9, "", ""), (0, texts[0], "", ""), (0, texts[0], "", "")]


def test_digests_of_whole_texts(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string, words string").repartition(3)
    want = []
    for doc_id, text, *_ in rows:
        words = (text or "").split()
        runs = [(0, len(words), 1)] if len(words) > 5 and len(set(words)) == 1 else plain_runs(words) if len(words) < 5000 else [(30000, 7, 1)]
        dropped = {k for s, length, p in runs for k in range(s + p, s + length)}
        s, length, p = min(runs, key=lambda r: (-r[1], r[0], r[2])) if runs else (None,) * 3
        kept = " ".join(w for k, w in enumerate(words) if k not in dropped)
        want.append((doc_id, len(runs), s, length, p, 1000 * length // p if runs else None,
                     sha256("".join(f"{a},{b},{c}\n" for a, b, c in runs).encode()).hexdigest(), sha256(kept.encode()).hexdigest()))
    assert sorted(map(tuple, run_digests(find_runs(docs)).collect()), key=str) == sorted(want, key=str)
    assert find_runs(docs.filter("doc_id < 0")).count() == 0
