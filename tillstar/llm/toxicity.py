"""Toxic passages and a toxicity score for each document.

Each word has a score: the log-odds of its use in toxic and in other labelled
texts, under a Dirichlet prior in proportion to its overall frequency, less a
small constant. Log-odds above zero count only as far as they are certain, those
below zero in full: clean words between two insults keep them apart. For a word
that the labelled texts do not know, its stem (the first four letters) stands in,
so that new forms of an insult count as well. Chance texts therefore sink on
average, and a stretch of words with a high sum is unusual. All
maximal such stretches are found in one pass over the words. How high a stretch
of a text of a given length comes by chance follows an extreme-value
distribution; its parameters are fitted to the texts labelled as not toxic.
What the stretches of a document exceed chance by gives its score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstar.llm.folds import held_out, labelled_sample, labelled_texts, without_copies
from tillstar.session import checkpoint_root
from tillstar.llm.text_arrays import PLAIN_WORDS, owners, slices, span_hashes, utf8, words

STEM = 4
MOST_LABELLED = 100_000
TOXIC_SCORE = 0.7
CHANCE = 0.01
_PRIOR_TEXTS = 10.0
_DOUBT = 3.0
_DRIFT = 0.05
#: A word is known if it is in so many labelled texts, or if fewer already show that it is toxic.
_KNOWN_TEXTS = 5


def _evidence(data: np.ndarray, bounds: np.ndarray):
    """Hashes of each word and of its stem, first byte and end of each word, and the texts' bounds in words."""
    hashes, starts, ends, docs = words(data, bounds, PLAIN_WORDS)
    begins = (data & 0xC0) != 0x80
    letters = np.append(np.flatnonzero(begins), np.full(STEM, len(data)))
    stem_ends = np.minimum(letters[np.cumsum(begins)[starts] - 1 + STEM], ends) if len(starts) else ends
    stems = ~span_hashes(PLAIN_WORDS[data], starts, stem_ends)
    return hashes, stems, starts, ends, docs


def segments(positions: list[int], before: list[float], after: list[float]) -> list[tuple[int, int, float]]:
    """All maximal-scoring stretches of a text: first and last word, and sum.

    Only words that score above zero are given, each with the sum of all scores
    before and after it. A stretch is extended backwards to an earlier one as
    long as that raises its sum. Each stretch remembers the last one that starts
    lower, so no stretch is passed over twice and the time is linear.
    """
    found: list[tuple] = []  # first, last, sum before it, sum to its end, last earlier one with a lower sum before it
    for at, total_before, total in zip(positions, before, after):
        first, k = at, len(found) - 1
        while True:
            while k >= 0 and found[k][2] >= total_before:
                k = found[k][4]
            if k < 0 or found[k][3] >= total:
                break
            first, _, total_before, _, lower = found[k]
            del found[k:]
            k = lower
        found.append((first, at, total_before, total, k))
    return [(a, b, after - before) for a, b, before, after, _ in found]


@dataclass
class ToxicityModel:
    """Word scores, the chance distribution of stretches, and the weights of the final score."""

    words: np.ndarray
    scores: np.ndarray
    rate: float = 1.0
    scale: float = 1.0
    weights: tuple[float, float, float] = (0.0, 0.0, 0.0)

    def __post_init__(self):
        self.first_bits = np.zeros(1 << 22, bool)
        self.first_bits[self.words >> np.uint64(42)] = True

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Scores of words or stems; NaN for those that are not known."""
        found = np.full(len(hashes), np.nan)
        likely = np.flatnonzero(self.first_bits[hashes >> np.uint64(42)])
        if len(likely):
            at = np.minimum(np.searchsorted(self.words, hashes[likely]), len(self.words) - 1)
            found[likely] = np.where(self.words[at] == hashes[likely], self.scores[at], np.nan)
        return found

    def passages(self, data: np.ndarray, bounds: np.ndarray):
        """For each text: number of words and stretches as (first byte, end, sum)."""
        whole, stem, starts, ends, docs = _evidence(data, bounds)
        value = self.look_up(whole)
        unknown = np.flatnonzero(np.isnan(value))
        value[unknown] = np.nan_to_num(self.look_up(stem[unknown]))
        value -= _DRIFT
        total = np.cumsum(value)
        hits = np.flatnonzero(value > 0)
        split = np.searchsorted(hits, docs)
        before, after = (total[hits] - value[hits]).tolist(), total[hits].tolist()
        hits = hits.tolist()
        for k, (a, b) in enumerate(zip(split[:-1].tolist(), split[1:].tolist())):
            found = segments(hits[a:b], before[a:b], after[a:b])
            yield int(docs[k + 1] - docs[k]), [(int(starts[i]), int(ends[j]), s) for i, j, s in found]

    def excess(self, n_words: int, sums: list[float]) -> list[float]:
        """By how much each stretch exceeds what chance gives a text of this length; above 0 it is rarer than one in a text."""
        chance = np.log(self.scale * max(n_words, 1))
        return [self.rate * s - chance for s in sums]

    def score(self, excess: list[float]) -> float:
        """Probability that a text with these stretches is toxic."""
        best, rest = _features(excess)
        bias, first, second = self.weights
        return float(1 / (1 + np.exp(-np.clip(bias + first * best + second * rest, -30, 30))))


def _features(excess: list[float]) -> tuple[float, float]:
    """The best stretch, and all that are above chance together; both grow slowly."""
    high = [x for x in excess if x > 0]
    return float(np.log1p(max(high, default=0.0))), float(np.log1p(sum(high)))


def _word_scores(docs: DataFrame, texts: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and scores of all words and stems that are known.

    docs has ``text`` and ``label``, texts the number of texts of each label.
    """
    def count(batches):
        found = []
        for batch in slices(batches, "text"):
            whole, stem, _, _, bounds = _evidence(*utf8(batch.column(0)))
            doc = owners(bounds)
            hashes, doc = np.concatenate([whole, stem]), np.concatenate([doc, doc])
            order = np.lexsort((doc, hashes))
            hashes, doc = hashes[order], doc[order]
            new = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])]) if len(doc) else np.zeros(0, bool)
            found.append((hashes[new], batch.column(1).to_numpy()[doc[new]]))
        if found:
            hashes, toxic = (np.concatenate(x) for x in zip(*found))
            hashes, which = np.unique(hashes, return_inverse=True)
            every, toxic = np.bincount(which, minlength=len(hashes)), np.bincount(which[toxic == 1], minlength=len(hashes))
            yield pa.record_batch({"word": hashes.view(np.int64), "other": every - toxic, "toxic": toxic})

    if not texts.get(0) or not texts.get(1):
        return np.zeros(0, np.uint64), np.zeros(0)
    counts = (docs.select("text", "label").mapInArrow(count, "word bigint, other bigint, toxic bigint")
              .groupBy("word").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic")))
    prior = 0.5 + _PRIOR_TEXTS * (F.col("other") + F.col("toxic")) / sum(texts.values())
    odds = [F.log((F.col(c) + prior) / F.greatest(texts[k] - F.col(c) + _PRIOR_TEXTS + 1 - prior, F.lit(0.5))) for k, c in ((0, "other"), (1, "toxic"))]
    doubt = _DOUBT * F.sqrt(1 / (F.col("other") + prior) + 1 / (F.col("toxic") + prior))
    ratio = odds[1] - odds[0]
    score = F.when(ratio > doubt, ratio - doubt).otherwise(F.least(ratio, F.lit(0.0)))
    # The sample's size is bounded, and so is the number of words that several of its texts share.
    table = counts.select("word", score.alias("score"), (F.col("other") + F.col("toxic")).alias("n")).where(f"score > 0 or n >= {_KNOWN_TEXTS}").toArrow()
    hashes, scores = table["word"].to_numpy().view(np.uint64), table["score"].to_numpy()
    order = np.argsort(hashes)
    return hashes[order], scores[order]


def _fit(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression with a weak penalty on all but the bias."""
    x, w = np.column_stack([np.ones(len(x)), x]), np.zeros(x.shape[1] + 1)
    penalty = np.diag([1e-6, 0.1, 0.1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, x.T @ (y - p) - penalty @ w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return tuple(float(v) for v in w)


def train_toxicity_model(docs: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED) -> ToxicityModel:
    """Learn from up to ``most_labelled`` labelled documents, leaving out the held-out third.

    Three quarters of them give the word scores, the others the chance
    distribution and the final weights. Without both kinds of label, every
    text later scores near 0.
    """
    checkpoint_root(docs.sparkSession)
    sample = without_copies(docs, labelled_sample(labels, "toxic", most_labelled)).checkpoint()
    part = F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(4))
    known = labelled_texts(docs, sample)
    texts = {label: n for label, n in sample.where(part > 0).groupBy("label").count().collect()}
    model = ToxicityModel(*_word_scores(known.where(part > 0), texts))

    def best(batches):
        for batch in slices(batches, "text"):
            found = [(n, [s for _, _, s in passages]) for n, passages in model.passages(*utf8(batch.column(0)))]
            n_words, sums = zip(*found)
            yield pa.record_batch({"label": batch.column(1), "n_words": pa.array(n_words, pa.int64()), "sums": pa.array(sums, pa.list_(pa.float64()))})

    # At most a quarter of the sample, without texts.
    table = known.where(part == 0).select("text", "label").mapInArrow(best, "label int, n_words bigint, sums array<double>").toArrow()
    label, n_words, sums = (np.array(table["label"].to_pylist()), table["n_words"].to_pylist(), table["sums"].to_pylist())
    if not len(label) or label.min() == label.max():
        model.weights = (-5.0, 1.0, 1.0)
        return model
    clean = [(n, max(s, default=0.0)) for n, s, y in zip(n_words, sums, label) if not y and n]
    top = np.array([s for _, s in clean])
    spread = top.std() * np.sqrt(6) / np.pi
    model.rate = 1 / max(spread, 0.5)
    model.scale = len(clean) / sum(n * np.exp(-model.rate * s) for n, s in clean)
    model.weights = _fit(np.array([_features(model.excess(n, s)) for n, s in zip(n_words, sums)]), label)
    return model


def find_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """All columns of ``docs`` with ``toxicity`` (0 to 1) and ``toxic_passages``.

    A passage is a struct of its first byte and end in the UTF-8 text and its
    expected number by chance, which is at most 0.01. Null and empty texts are
    scored like texts without any toxic word. Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop("toxicity", "toxic_passages")
    passage = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("by_chance", pa.float64())]))

    def score(batches):
        model = shared.value
        for batch in slices(batches, "text"):
            data, bounds = utf8(batch.column(batch.schema.get_field_index("text")))
            scores, passages = [], []
            for first, (n, found) in zip(bounds.tolist(), model.passages(data, bounds)):
                excess = model.excess(n, [s for _, _, s in found])
                scores.append(model.score(excess))
                passages.append([{"start": a - first, "end": b - first, "by_chance": float(np.exp(-x))}
                                 for (a, b, _), x in zip(found, excess) if x >= -np.log(CHANCE)])
            yield pa.record_batch([*batch.columns, pa.array(scores, pa.float64()), pa.array(passages, passage)],
                                  names=[*batch.schema.names, "toxicity", "toxic_passages"])

    added = StructType.fromDDL("toxicity double, toxic_passages array<struct<start:bigint,end:bigint,by_chance:double>>")
    return kept.mapInArrow(score, StructType(kept.schema.fields + added.fields))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all ``documents``, learned from ``labels`` of those that are not held out."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    found = find_toxicity(docs.select(F.col("doc_id").cast("bigint"), "text"), train_toxicity_model(docs, labels))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), F.col("toxicity").alias("score"),
                        (F.col("toxicity") >= TOXIC_SCORE).cast("int").alias("predicted"), F.size("toxic_passages").alias("n_passages"))
