"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame that is written
as Parquet and read again as the next stage's ``docs``; ``folder`` holds the
tables that models and searches need (``labels``, ``benchmark``). All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.decontamination import cut_benchmark_passages, find_benchmark_passages
from tillstar.llm.near_duplicates import near_duplicates
from tillstar.llm.packing import pack_documents
from tillstar.llm.surrogates import replace_personal_data
from tillstar.llm.toxicity import TOXIC_SCORE, find_toxicity, train_toxicity_model
from tillstar.session import new_run_id, shared_path
from tillstar.sources.warehouse import remove_own_folder

SURROGATE_KEY = "example key"


def _few_texts_at_once(spark: SparkSession) -> None:
    """Send whole texts to Python in small batches, so that workers which serve all stages need little memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")


def _with_length(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with ``n_chars`` as it is after the text has changed."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs.select(*columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score as toxic go."""
    _few_texts_at_once(spark)
    model = train_toxicity_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return find_toxicity(docs, model).where(F.col("toxicity") < TOXIC_SCORE).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates, the row with the smallest id stays.

    Rows are told apart by a key of their own, as ids can be missing or repeated:
    a row goes only if another one of its group stays. Rows without an id come
    last in a group, and texts without words have no group.
    """
    _few_texts_at_once(spark)
    # Stored, so that each row has the same key whenever it is read.
    folder = shared_path(spark, "keyed", new_run_id())
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(folder)
    keyed = spark.read.parquet(folder)
    found = near_duplicates(keyed.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id").checkpoint()
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    stays = found.join(keyed.select("_row", "doc_id"), "_row").groupBy("component_id").agg(F.min_by("_row", order).alias("_row"))
    dropped = found.join(stays, "_row", "left_anti").select("_row")
    return keyed.join(dropped, "_row", "left_anti").select(*docs.columns)


def cut_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Passages of benchmark items are cut out; a document that has nothing else goes."""
    _few_texts_at_once(spark)
    found = find_benchmark_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    rest = found.where((F.col("n_hit") == 0) | (F.col("n_hit") < F.col("n_words")))
    return _with_length(cut_benchmark_passages(rest), docs.columns)


def replace_private(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Personal data gives way to surrogates."""
    return _with_length(replace_personal_data(docs, SURROGATE_KEY), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents become pieces of training sequences, with their token ids."""
    _few_texts_at_once(spark)
    return pack_documents(docs, keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", cut_benchmarks),
    ("personal data", replace_private),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` in ``folder``.

    A stage's result is removed once the next stage has written its own.
    """
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), shared_path(spark, "corpus", new_run_id())
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{k}")
        docs = spark.read.parquet(f"{out}/{k}")
        if k:
            remove_own_folder(spark, f"{out}/{k - 1}")
    return docs
