"""Token ids of a corpus as ORC files, and the way back.

Each row holds one document's ids. ORC stores integers run-length encoded, in
stripes that tasks read in parallel; row indexes and a Bloom filter on
``doc_id`` let a lookup skip the stripes that cannot hold a document. Files
follow each other in ascending ``doc_id`` order.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.llm.text_arrays import slices, utf8
from tillstar.llm.token_ids import encoder, tokenizer_json
from tillstar.session import new_run_id, shared_path

_FILE_SCHEMA = "doc_id bigint, shard int, start_in_shard bigint, n_tokens bigint, ids array<int>"
_ORC = {"compression": "zstd", "orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01",
        "orc.row.index.stride": "1000", "orc.stripe.size": str(64 << 20)}


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = 2) -> None:
    """Write the ids of every text, each followed by ``end_id``, to ORC files in ``folder``.

    docs needs ``doc_id`` and ``text``; other columns are ignored. A null text
    counts as empty and gives the end id alone. Rows that repeat a ``doc_id``
    are all written, next to each other. An empty table gives files without rows.
    """
    description = tokenizer_json(tokenizer)

    def encode(batches):
        shard, position = TaskContext.get().partitionId(), 0
        for batch in slices(batches, "text"):
            ids, bounds = encoder(description).encode(*utf8(batch.column(1)))
            n = np.diff(bounds) + 1
            ends = np.cumsum(n)
            flat = np.full(ends[-1], end_id, np.int32)
            kept = np.ones(len(flat), bool)
            kept[ends - 1] = False
            flat[kept] = ids
            lists = pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), flat)
            yield pa.record_batch([batch.column(0), np.full(len(n), shard, np.int32), position + ends - n, n, lists],
                                  names=["doc_id", "shard", "start_in_shard", "n_tokens", "ids"])
            position += int(ends[-1])

    tie = F.xxhash64("text")
    rows = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id", tie).sortWithinPartitions("doc_id", tie)
    rows.mapInArrow(encode, _FILE_SCHEMA).write.options(**_ORC).orc(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids, from files of ``write_token_files``."""
    rows = spark.read.schema(_FILE_SCHEMA).orc(folder)
    before = F.sum("in_shard").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = rows.groupBy("shard").agg(F.sum("n_tokens").alias("in_shard")).select("shard", F.coalesce(before, F.lit(0)).alias("before"))
    # One row for each task that wrote: small enough to send everywhere.
    return rows.join(F.broadcast(shards), "shard").select("doc_id", (F.col("before") + F.col("start_in_shard")).alias("start"), "n_tokens", "ids")


def id_checksums(tokens: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and the CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    def digest(batches):
        for batch in batches:
            lists = batch.column(3)
            bounds = np.asarray(lists.offsets)
            data = memoryview(np.asarray(lists.values).astype("<u4")).cast("B")
            sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            yield pa.record_batch([batch.column(0), batch.column(1), np.diff(bounds).astype(np.int64), pa.array(sums, pa.int64())],
                                  names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.select("doc_id", "start", "n_tokens", "ids").mapInArrow(digest, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_file_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of ``documents`` in ``folder`` to token files and sum up what the files hold."""
    out = shared_path(spark, "token-files", new_run_id())
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), out)
    return id_checksums(read_token_files(spark, out))
