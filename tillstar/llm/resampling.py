"""Choosing training documents that resemble a target by importance resampling.

Two generative models give each text a probability: one has the frequencies of
hashed words and word pairs in the target texts, the other those in all texts.
The logarithm of their ratio is a document's weight. Documents are drawn
without replacement in proportion to their weights: each gets Gumbel noise on
top, and those with the highest sums are taken.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.folds import held_out, labelled_sample, labelled_texts
from tillstar.llm.text_arrays import SPACED_WORDS, mixed, owners, slices, utf8, words
from tillstar.session import new_run_id, shared_path

BUCKET_BITS = 16
MOST_LABELLED = 100_000
#: Words that a text's weight counts for. Without a common length, only the longest texts would be drawn or left.
TYPICAL_WORDS = 50
KEPT_SHARE = 0.5


def _features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and pairs of neighbours, and the text each belongs to."""
    hashes, _, _, docs = words(data, bounds, SPACED_WORDS)
    doc = owners(docs)
    pairs = mixed(hashes[:-1] * np.uint64(3) + hashes[1:])[doc[:-1] == doc[1:]] if len(hashes) else hashes
    shift = np.uint64(64 - BUCKET_BITS)
    found = np.concatenate([hashes >> shift, pairs >> shift]).astype(np.int64)
    return found, np.concatenate([doc, doc[:-1][doc[:-1] == doc[1:]]])


def _frequencies(docs: DataFrame) -> np.ndarray:
    """Smoothed share of each bucket in all texts of ``docs``."""
    def count(batches):
        counts = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in slices(batches, "text"):
            counts += np.bincount(_features(*utf8(batch.column(0)))[0], minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": used.astype(np.int32), "n": counts[used]})

    # One row for each bucket at most.
    table = docs.select("text").mapInArrow(count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.ones(1 << BUCKET_BITS)
    counts[table["bucket"].to_numpy()] += table["n"].to_numpy()
    return counts / counts.sum()


def importance_weights(docs: DataFrame, target: DataFrame) -> DataFrame:
    """doc_id and log_weight: how much likelier each text is in ``target`` than among all ``docs``.

    The mean over a text's words and pairs counts as ``TYPICAL_WORDS`` of them.
    Texts without a word, null ones included, weigh as much as in both models: 0.
    """
    ratio = docs.sparkSession.sparkContext.broadcast(np.log(_frequencies(target)) - np.log(_frequencies(docs)))

    def weigh(batches):
        for batch in slices(batches, "text"):
            found, doc = _features(*utf8(batch.column(1)))
            n = np.bincount(doc, minlength=batch.num_rows)
            sums = np.bincount(doc, ratio.value[found], minlength=batch.num_rows)
            yield pa.record_batch([batch.column(0), TYPICAL_WORDS * sums / np.maximum(n, 1)], names=["doc_id", "log_weight"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(weigh, "doc_id bigint, log_weight double")


def _threshold(keys: DataFrame, wanted: int) -> float:
    """The ``wanted``-th highest key, found by counting in ever narrower ranges."""
    low, high, above = *keys.agg(F.min("key"), F.max("key")).first(), 0
    while low < high:
        step = (high - low) / 1024
        if low + step == low or high - step == high:
            break
        cell = F.least(F.floor((F.col("key") - low) / step), F.lit(1023))
        for k, n, least, most in sorted(keys.where(F.col("key").between(low, high)).groupBy(cell.alias("cell"))
                                        .agg(F.count("*"), F.min("key"), F.max("key")).collect(), reverse=True):
            if above + n >= wanted:
                low, high = least, most
                break
            above += n
    return low


def resample(docs: DataFrame, target: DataFrame, share: float = KEPT_SHARE, seed: int = 0) -> DataFrame:
    """doc_id, log_weight, key and selected for each row: a draw of ``share`` of all rows, without replacement.

    Noise depends on the seed and the id alone, so a draw can be repeated. Rows
    whose key equals the last one drawn are all selected, as copies of a row
    are. An empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = shared_path(spark, "resampling", new_run_id())
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 0.5) / float(1 << 53)
    importance_weights(docs, target).withColumn("key", F.col("log_weight") - F.log(-F.log(uniform))).write.parquet(folder)
    keys = spark.read.parquet(folder)
    wanted = int(np.ceil(share * keys.count()))
    last = _threshold(keys, wanted) if wanted else float("inf")
    return keys.withColumn("selected", F.col("key") >= last)


def select_like_good_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Draw half of all ``documents``, preferring those like the texts labelled as good.

    The target is a sample of up to 100,000 documents with ``quality`` 1 in
    ``labels`` that are not held out.
    """
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    target = labelled_texts(docs, labelled_sample(labels.where("quality = 1"), "quality", MOST_LABELLED))
    return resample(docs, target).withColumn("held_out", held_out("doc_id"))
