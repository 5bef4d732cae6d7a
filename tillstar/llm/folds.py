"""Which documents models may learn from."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.text_arrays import PLAIN_WORDS, runs_of, slices, utf8, words


def held_out(doc_id: str) -> Column:
    """True for the third of all documents that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def labelled_sample(labels: DataFrame, label: str, most: int) -> DataFrame:
    """doc_id and ``label`` (0 or 1) of up to ``most`` labelled documents that are not held out.

    The sample is drawn evenly by a hash of the id. A document whose labels
    contradict each other counts as 1; null labels are left out.
    """
    return (labels.select(F.col("doc_id").cast("bigint"), F.col(label).cast("int").alias("label"))
            .where(F.col("label").isNotNull() & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
            .groupBy("doc_id").agg(F.max("label").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))


def labelled_texts(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """doc_id, text and label of the documents in a sample.

    The sample's ids and labels, bounded by its size, are sent to all tasks, so
    that no text is shuffled.
    """
    return docs.select(F.col("doc_id").cast("bigint"), "text").where("text is not null").join(F.broadcast(sample), "doc_id")


def without_copies(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """The sample with one document of each set of copies.

    Copied texts would make each of their words look typical of their label.
    Texts count as copies if they have the same smallest hash of five
    consecutive words, as most near copies do.
    """
    def smallest(batches):
        for batch in slices(batches, "text"):
            hashes, _, _, bounds = words(*utf8(batch.column(0)), PLAIN_WORDS)
            runs, marks = runs_of(hashes, 5), []
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                found = runs[a:b - 4] if b - a >= 5 else hashes[a:b]
                marks.append(int(found.min()) >> 1 if len(found) else 0)
            yield pa.record_batch({"doc_id": batch.column(1), "label": batch.column(2), "mark": np.array(marks, np.int64)})

    marked = labelled_texts(docs, sample).select("text", "doc_id", "label").mapInArrow(smallest, "doc_id bigint, label int, mark bigint")
    return marked.groupBy("mark").agg(F.max(F.struct("label", "doc_id")).alias("kept")).select("kept.doc_id", "kept.label")
