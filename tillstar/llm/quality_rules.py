"""Quality rules for documents whose limits follow each language and source.

A share of symbols or of repeated words that is normal in one source marks
junk in another. So a document is compared with its own kind: quantile
sketches of each measure are taken per language and source, and a document
goes if one of its measures lies far outside what is usual there.

1. Measure each document: words, their characters, symbols, repeated lines
   and words in repeated phrases.
2. Drop the documents that fail the fixed basic rules, and sketch the measures
   of the others per language and source. Sketches can be merged, so a kind
   with fewer than ``FEW_ROWS`` documents takes its limits from all documents
   of its language, and a small language from all documents.
3. Join the limits to the documents and filter.

All steps are built-in functions, and no step holds more than one document or
a few sketches, whose size is fixed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.session import new_run_id, shared_path

MIN_WORDS = 50
#: At most this percentage of a document's words may lie in phrases that it repeats.
MOST_REPEATED = 50
FEW_ROWS = 500
#: Up to a tenth of a kind may be junk, so what the rest holds is usual.
OUTER = 0.9
#: A limit lies this many times as far beyond the outer quantile as that lies from the median.
REACH = 3
#: The ratios that are compared, each with the smallest upper limit: so little is never junk, however uniform its kind.
COMPARED = {"symbol_share": ("n_symbols", "word_chars", 0.05), "line_share": ("n_dup_lines", "n_words", 0.05),
            "repeat_share": ("n_repeat_words", "n_words", 0.2), "word_length": ("word_chars", "n_words", 0.0)}
#: The measure that can be too low as well.
TWO_SIDED = "word_length"


def _repeated_words(docs: DataFrame) -> DataFrame:
    """Adds n_repeat_words: how many ``words`` lie in three consecutive ones that the text holds more than once.

    Each column uses the one before more than once, so that Spark stores it
    for the row and does not compute it again.
    """
    docs = docs.withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))
    docs = docs.withColumn("phrases", F.expr("""if(size(hashes) < 4, array(), transform(sequence(0, size(hashes) - 3),
        k -> named_struct('phrase', xxhash64(hashes[k], hashes[k + 1], hashes[k + 2]), 'place', k)))"""))
    docs = docs.withColumn("phrases", F.expr("if(size(array_distinct(phrases.phrase)) = size(phrases), array(), sort_array(phrases))"))
    docs = docs.withColumn("places", F.expr("""sort_array(transform(filter(phrases, (p, k) -> p.phrase <=> get(phrases, k - 1).phrase
        or p.phrase <=> get(phrases, k + 1).phrase), p -> p.place))"""))
    return docs.withColumn("n_repeat_words", F.expr("""aggregate(places, named_struct('last', -3, 'total', 0L),
        (found, k) -> named_struct('last', k, 'total', found.total + least(3, k - found.last)), found -> found.total)""")).drop("hashes", "phrases", "places")


def measure_texts(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source, n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each row."""
    text = F.coalesce("text", F.lit(""))
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "lang", "source", text.alias("text"),
                       F.regexp_extract_all(text, F.lit(r"([^\x20\x09-\x0D]+)"), 1).alias("words"))
    docs = docs.withColumn("lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    return _repeated_words(docs).select(
        "doc_id", "lang", "source", F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"), "n_repeat_words")


def _limits(name: str) -> Column:
    """The lowest and highest usual value, from a sketch."""
    low, middle, high = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (1 - OUTER, 0.5, OUTER))
    highest = F.greatest(high + REACH * (high - middle), F.lit(COMPARED[name][2]))
    return F.struct((low - REACH * (middle - low) if name == TWO_SIDED else F.lit(0.0)).alias("low"), highest.alias("high"))


def usual_limits(measured: DataFrame) -> DataFrame:
    """For each lang and source, the lowest and highest usual value of every compared measure."""
    sketches = measured.groupBy("lang", "source").agg(F.count("*").alias("n"), *(F.kll_sketch_agg_double(c).alias(c) for c in COMPARED)).checkpoint()
    merge = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(c).alias(c) for c in COMPARED)]
    limits = lambda found: F.struct(*(_limits(c).alias(c) for c in COMPARED)).alias(found)
    every = sketches.agg(*merge).filter("n > 0").select(limits("every"))
    languages = sketches.groupBy("lang").agg(*merge).select(F.col("lang").alias("of"), F.when(F.col("n") >= FEW_ROWS, limits("_")).alias("language"))
    kinds = sketches.select("lang", "source", F.when(F.col("n") >= FEW_ROWS, limits("_")).alias("kind"))
    return (kinds.join(languages, F.col("lang").eqNullSafe(F.col("of")))
            .select("lang", "source", F.coalesce("kind", "language", every.scalar()).alias("usual")))


def judge_texts(docs: DataFrame) -> DataFrame:
    """The measures of each row, whether it fails the basic rules (base_failed) and whether it stays (kept).

    A document without text, or with fewer than ``MIN_WORDS`` words, fails. A
    null language or source counts as one of its own. Repeated rows are judged
    alike; other columns are ignored.
    """
    spark, folder = docs.sparkSession, shared_path(docs.sparkSession, "quality", new_run_id())
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    measured = measure_texts(docs).withColumn("base_failed", failed)
    ratios = (F.when(~F.col("base_failed"), F.try_divide(part, whole)).alias(name) for name, (part, whole, _) in COMPARED.items())
    measured.select("*", *ratios).write.parquet(folder)
    measured = spark.read.parquet(folder)
    usual = usual_limits(measured.filter("not base_failed")).withColumnsRenamed({"lang": "of_lang", "source": "of_source"})
    within = F.lit(True)
    for name in COMPARED:
        within &= F.col(name).between(F.col(f"usual.{name}.low"), F.col(f"usual.{name}.high"))
    joined = measured.join(usual, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")), "left")
    return joined.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & F.coalesce(within, F.lit(True))).alias("kept"), "lang", "source")


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdicts of all ``documents``."""
    return judge_texts(spark.read.parquet(f"{folder}/documents.parquet"))
