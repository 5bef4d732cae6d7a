"""Finding and cutting out passages of benchmarks in training documents.

Every run of ten words of a benchmark item is a window; an item of fewer words
is one window. Each task indexes the texts of its share of the documents and
searches all windows in that index. Overlapping occurrences merge into spans.

A word that no benchmark item uses can't lie in a window, so it splits the text;
stretches shorter than the shortest window are left out of the index. Both are
exact, and neither applies when the benchmarks use every word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstar.llm.full_text_index import FullTextIndex
from tillstar.session import new_run_id, shared_path
from tillstar.llm.text_arrays import PLAIN_WORDS, slices, utf8, words

WINDOW = 10
#: Words of benchmark items that are searched in one pass; more items take more passes.
BLOCK_WORDS = 5_000_000
#: Text that is indexed at once.
INDEX_BYTES = 4 << 20

_COLUMNS = "n_words bigint, found_items array<string>, found_spans array<struct<start:bigint,end:bigint>>, n_hit bigint"
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


class PhraseBlock:
    """The windows of some benchmark items, with their words as small numbers."""

    def __init__(self, items: list[tuple[str, np.ndarray]], window: int):
        self.vocabulary = np.unique(np.concatenate([w for _, w in items]))
        self.items, windows = [i for i, _ in items], {}
        for k, (_, found) in enumerate(items):
            symbols = np.searchsorted(self.vocabulary, found) + 2
            size = min(window, len(symbols))
            cut = np.lib.stride_tricks.sliding_window_view(symbols, size)
            windows.setdefault(size, []).append(np.column_stack([cut, np.full(len(cut), k)]))
        self.by_size = {}
        for size, rows in windows.items():
            rows = np.unique(np.concatenate(rows), axis=0)
            phrases, which = np.unique(rows[:, :-1], axis=0, return_inverse=True)
            which = which.ravel()
            order = np.argsort(which, kind="stable")
            bounds = np.searchsorted(which[order], np.arange(len(phrases) + 1))
            self.by_size[size] = phrases, rows[order, -1], bounds
        self.shortest = min(self.by_size)

    def occurrences(self, hashes: np.ndarray, docs: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, int, np.ndarray, np.ndarray]]:
        """First word, row among the phrases, size, items and their bounds for all windows in the given words."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == hashes
        edge = np.zeros(len(hashes) + 1, bool)
        edge[docs] = True
        begins = np.flatnonzero(known & (edge[:-1] | ~np.concatenate([[False], known[:-1]])))
        ends = np.flatnonzero(known & (edge[1:] | ~np.concatenate([known[1:], [False]]))) + 1
        long = ends - begins >= self.shortest
        begins, sizes = begins[long], (ends - begins)[long]
        if not len(begins):
            return []
        # The stretches one after another, a separator (1) before each.
        first = np.cumsum(sizes + 1) - sizes
        text = np.ones(int(sizes.sum()) + len(sizes), np.int64)
        origin = np.repeat(begins - first, sizes + 1) + np.arange(len(text))
        inside = np.ones(len(text), bool)
        inside[first - 1] = False
        text[inside] = at[origin[inside]] + 2
        index = FullTextIndex(text, len(self.vocabulary) + 2)
        found = []
        for size, (phrases, items, bounds) in self.by_size.items():
            rows, places = index.find(phrases)
            found.append((origin[places], rows, size, items, bounds))
        return found


def phrase_blocks(benchmark: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS):
    """The items of ``benchmark`` (``item_id``, ``text``) in blocks; items without a word are left out."""
    rows, size = [], 0
    for item, text in benchmark.selectExpr("cast(item_id as string)", "text").where("item_id is not null and text is not null").toLocalIterator():
        data = np.frombuffer(text.encode(), np.uint8)
        found = words(data, np.array([0, len(data)]), PLAIN_WORDS)[0]
        if len(found):
            rows.append((item, found))
            size += len(found)
        if size >= block_words:
            yield PhraseBlock(rows, window)
            rows, size = [], 0
    if rows:
        yield PhraseBlock(rows, window)


def _merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unions of overlapping or touching spans."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.concatenate([[True], starts[1:] > ends[:-1]])
    return starts[new], ends[np.append(np.flatnonzero(new)[1:] - 1, len(ends) - 1)]


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """All columns of ``docs`` with what each text shares with ``benchmark``.

    ``n_words``; ``found_items``, the ids (as text) of items with a window in
    the document, sorted as text; ``found_spans``, merged spans of words (from
    0, end excluded) that lie in a window; ``n_hit``, the number of these words.
    Null texts have no words. Without items, or with items of no word, nothing
    is found. Columns of ``docs`` with these names are replaced.
    """
    kept = docs.drop("n_words", "found_items", "found_spans", "n_hit")
    result = kept.selectExpr("*", "cast(0 as bigint) n_words", "cast(array() as array<string>) found_items",
                             "cast(array() as array<struct<start:bigint,end:bigint>>) found_spans", "cast(0 as bigint) n_hit")
    schema = StructType(kept.schema.fields + StructType.fromDDL(_COLUMNS).fields)
    spark, blocks = docs.sparkSession, phrase_blocks(benchmark, window)
    block = next(blocks, None)
    while True:
        result = result.mapInArrow(_search(spark.sparkContext.broadcast(block)), schema)
        block = next(blocks, None)
        if block is None:
            return result
        # What earlier blocks have found is stored, so that only one is held at a time.
        folder = shared_path(spark, "passages", new_run_id())
        result.write.parquet(folder)
        result = spark.read.parquet(folder)


def _search(shared):
    """Adds what one block of items finds to what earlier ones have found."""
    def search(batches):
        block = shared.value
        for batch in slices(batches, "text", INDEX_BYTES):
            names = batch.schema.names
            hashes, _, _, docs = words(*utf8(batch.column(names.index("text"))), PLAIN_WORDS)
            items = [set(x) for x in batch.column(names.index("found_items")).to_pylist()]
            spans = [[(s["start"], s["end"]) for s in x] for x in batch.column(names.index("found_spans")).to_pylist()]
            for first, rows, size, of, bounds in block.occurrences(hashes, docs) if block and len(hashes) else ():
                owner = np.searchsorted(docs, first, side="right") - 1
                order = np.argsort(owner, kind="stable")
                hit, begins = np.unique(owner[order], return_index=True)
                for doc, mine in zip(hit.tolist(), np.split(order, begins[1:])):
                    for row in np.unique(rows[mine]).tolist():
                        items[doc].update(block.items[k] for k in of[bounds[row]:bounds[row + 1]].tolist())
                    begin = first[mine] - docs[doc]
                    spans[doc] += zip(begin.tolist(), (begin + size).tolist())
            for k, found in enumerate(spans):
                if found:
                    spans[k] = list(zip(*(x.tolist() for x in _merged(*np.array(found).T))))
            columns = dict(zip(names, batch.columns)) | {
                "n_words": np.diff(docs), "found_items": pa.array([sorted(x) for x in items], pa.list_(pa.string())),
                "found_spans": pa.array([[{"start": a, "end": b} for a, b in x] for x in spans], _SPANS),
                "n_hit": np.array([sum(b - a for a, b in x) for x in spans], np.int64)}
            yield pa.record_batch(columns)

    return search


def cut_benchmark_passages(found: DataFrame) -> DataFrame:
    """Texts of ``find_benchmark_passages`` without the words in ``found_spans``.

    What lies before and after a passage is joined by a line break. The columns
    that the search added are dropped, and texts without a passage stay as they are.
    """
    def cut(batches):
        for batch in slices(batches, "text"):
            names = batch.schema.names
            column = batch.column(names.index("text"))
            data, bounds = utf8(column)
            _, starts, ends, docs = words(data, bounds, PLAIN_WORDS)
            texts = column.to_pylist()
            for k, spans in enumerate(batch.column(names.index("found_spans")).to_pylist()):
                if spans:
                    at, parts = bounds[k], []
                    for span in spans:
                        parts.append(data[at:starts[docs[k] + span["start"]]].tobytes().decode())
                        at = ends[docs[k] + span["end"] - 1]
                    texts[k] = "\n".join(x for x in (*parts, data[at:bounds[k + 1]].tobytes().decode()) if x)
            columns = {n: c for n, c in zip(names, batch.columns) if n in kept.names} | {"text": pa.array(texts, column.type)}
            yield pa.record_batch(columns)

    kept = found.drop("n_words", "found_items", "found_spans", "n_hit").schema
    return found.mapInArrow(cut, kept)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """What each of the ``documents`` shares with the ``benchmark`` items."""
    docs, benchmark = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    found = find_benchmark_passages(docs.select(F.col("doc_id").cast("bigint"), "text"), benchmark)
    return found.select("doc_id", "n_words", "n_hit", F.size("found_items").cast("bigint").alias("n_items"),
                        F.sha2(F.concat_ws(",", "found_items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
