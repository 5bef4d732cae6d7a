"""Scans over words and letters against plain versions, on numbers and texts made up here."""

import random
import time

import numpy as np
import pyarrow as pa

from tillstar.llm.language import BUCKET_BITS, LanguageModel, _letter_runs
from tillstar.llm.text_arrays import utf8
from tillstar.llm.toxicity import segments


def plain_segments(scores: list[float]) -> list[tuple[int, int]]:
    """The stretch with the highest sum, then the same to its left and right."""
    best = max(((sum(scores[a:b]), -(b - a), -a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0,))
    if best[0] <= 0:
        return []
    a, b = -best[2], best[3]
    return plain_segments(scores[:a]) + [(a, b - 1)] + [(b + x, b + y) for x, y in plain_segments(scores[b:])]


def found_segments(scores: list[float]) -> list[tuple[int, int, float]]:
    totals = np.cumsum([0, *scores])
    hits = [k for k, score in enumerate(scores) if score > 0]
    return segments(hits, totals[hits].tolist(), totals[[k + 1 for k in hits]].tolist())


def test_stretches_match_a_plain_search():
    rnd = random.Random(2)
    for _ in range(400):
        scores = [rnd.uniform(-1, 1) for _ in range(rnd.randint(0, 14))]
        assert [s[:2] for s in found_segments(scores)] == plain_segments(scores)


def test_twice_the_words_take_about_twice_the_time():
    def seconds(n):
        scores = [x for k in range(n) for x in (1.0, -1.5 if k < n // 2 else -0.5)]  # sums fall, then rise
        start = time.process_time()
        found_segments(scores)
        return time.process_time() - start
    assert min(seconds(80_000) for _ in range(3)) < 8 * min(seconds(20_000) for _ in range(3)) + 0.1


def test_a_text_is_judged_without_its_neighbours():
    rnd = np.random.default_rng(1)
    model = LanguageModel(["a", "b", "c"], rnd.integers(0, 50, (1 << BUCKET_BITS, 3)))
    texts = ["ab", "x", "", "été", "one two", "z9", "q"]
    alone = [model.classify(*_letter_runs(*utf8(pa.array([t]))))[1][0] for t in texts]
    together = model.classify(*_letter_runs(*utf8(pa.array(texts))))[1]
    np.testing.assert_allclose(alone, together)
