"""Language identification by naive Bayes over hashed character n-grams.

Training counts the runs of one to three characters of every labelled text in
each language. The matrix of log-probabilities has a fixed number of hashed
n-grams and one column for each language, so it can be sent to every task;
there a batch of texts is scored by adding up the rows of its n-grams.
"""

from __future__ import annotations

import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.folds import held_out
from tillstar.llm.text_arrays import slices, utf8

BUCKET_BITS = 15
ORDERS = 3
UNDETERMINED = "und"
_SPACE = 32


@cache
def _letters() -> np.ndarray:
    """Each code point's lower-case letter, or a space if it is no letter."""
    table = np.full(0x110000, _SPACE, np.uint32)
    for code in range(0x110000):
        if unicodedata.category(char := chr(code))[0] == "L":
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


def _letter_runs(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters with single spaces between words, and each text's bounds among them."""
    codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    first = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[bounds]
    letters = _letters()[codes]
    kept = letters != _SPACE
    kept[1:] |= letters[:-1] != _SPACE
    begins = first[:-1][first[:-1] < first[1:]]
    kept[begins] = letters[begins] != _SPACE  # the letter before belongs to another text
    before = np.concatenate([[0], np.cumsum(kept)])
    return letters[kept], before[first]


def _ngrams(letters: np.ndarray, bounds: np.ndarray, order: int) -> np.ndarray:
    """The bucket of the n-gram that begins at each position; those at the end of a text go on with spaces."""
    def mixed(parts) -> np.ndarray:
        found = np.full(len(parts[0]), order, np.uint32)
        for part in parts:
            found = (found ^ part) * np.uint32(0x9E3779B1)
            found ^= found >> np.uint32(15)
        return found >> np.uint32(32 - BUCKET_BITS)

    padded = np.concatenate([letters, np.full(order - 1, _SPACE, np.uint32)])
    grams = mixed([padded[k:k + len(letters)] for k in range(order)])
    starts, ends = bounds[:-1], bounds[1:]
    for left in range(1, order):  # letters left in the text
        at = ends[ends - starts >= left] - left
        grams[at] = mixed([padded[at + k] if k < left else np.full(len(at), _SPACE, np.uint32) for k in range(order)])
    return grams


def _text_slices(batches):
    """Batches small enough for all their n-grams, with the texts' letters."""
    for batch in slices(batches, "text", 1 << 20):
        yield batch, *_letter_runs(*utf8(batch.column(batch.schema.get_field_index("text"))))


class LanguageModel:
    """Log-probability of each hashed n-gram in each language."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        smooth = counts + 0.5
        self.weights = np.log(smooth / smooth.sum(0)).astype(np.float32)

    def classify(self, letters: np.ndarray, bounds: np.ndarray) -> tuple[list[str], np.ndarray]:
        """Language and its probability for each text."""
        filled = bounds[:-1] < bounds[1:]
        sums = np.zeros((len(filled), len(self.languages)))
        step = max(1, (1 << 22) // max(1, len(self.languages)))
        for order in range(1, ORDERS + 1) if self.languages and len(letters) else ():
            grams = _ngrams(letters, bounds, order)
            for first in range(0, len(grams), step):
                last = min(first + step, len(grams))
                docs = np.flatnonzero(filled & (bounds[:-1] < last) & (bounds[1:] > first))
                sums[docs] += np.add.reduceat(self.weights[grams[first:last]], np.maximum(bounds[docs] - first, 0), axis=0, dtype=np.float64)
        if not self.languages:
            return [UNDETERMINED] * len(filled), np.zeros(len(filled))
        best = sums.argmax(1)
        score = 1 / np.exp(np.maximum(sums - sums.max(1, keepdims=True), -700)).sum(1)
        return [self.languages[k] if f else UNDETERMINED for k, f in zip(best, filled)], np.where(filled, score, 0.0)


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of all rows in which neither is null."""
    def count(batches):
        counts: dict[str, np.ndarray] = {}
        for batch, letters, bounds in _text_slices(batches):
            languages, which = np.unique(np.array(batch.column(1).to_pylist(), object).astype(str), return_inverse=True)
            which = np.repeat(which, np.diff(bounds))
            for order in range(1, ORDERS + 1):
                cells = np.bincount(which << BUCKET_BITS | _ngrams(letters, bounds, order), minlength=len(languages) << BUCKET_BITS)
                for language, cell in zip(languages.tolist(), cells.reshape(len(languages), -1)):
                    counts[language] = counts.get(language, 0) + cell
        for language, cell in counts.items():
            buckets = np.flatnonzero(cell)
            yield pa.record_batch({"lang": pa.array([language] * len(buckets), pa.string()), "bucket": buckets.astype(np.int32), "n": cell[buckets]})

    labelled = docs.select("text", F.col("lang").cast("string").alias("lang")).where("text is not null and lang is not null")
    # One row for each language and bucket: the size depends on neither rows nor texts.
    table = labelled.mapInArrow(count, "lang string, bucket int, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages, which = np.unique(np.array(table["lang"].to_pylist(), str), return_inverse=True)
    counts = np.zeros((1 << BUCKET_BITS, len(languages)))
    counts[table["bucket"].to_numpy(), which] = table["n"].to_numpy()
    return LanguageModel(languages.tolist(), counts)


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (the language's probability) for each row.

    Null texts and texts without a letter are ``und`` with score 0, as is
    every text if the model has learned from no row. On equal scores the first
    language by name wins. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch, letters, bounds in _text_slices(batches):
            languages, scores = shared.value.classify(letters, bounds)
            yield pa.record_batch({"doc_id": batch.column(0), "lang_pred": pa.array(languages, pa.string()), "score": scores})

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(score, "doc_id bigint, lang_pred string, score double")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of all ``documents``, learned from those that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = train_language_model(docs.where(~held_out("doc_id")))
    return predict_language(docs, model).select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
