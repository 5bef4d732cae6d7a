"""Packing documents into training sequences of a fixed length.

Texts become token ids; only those longer than a sequence are cut. Which
pieces share a sequence is planned on the histogram of piece lengths, which
has at most one entry for each length however large the corpus is:

* the large pieces are ranked by length and divided into groups of equal
  number, and each is taken to be as long as its group's longest,
* for these few sizes the fullest configurations are searched one after
  another, and each is used as often as its groups allow,
* the actual pieces take the places in the order of their rank, which leaves
  a little more room than planned,
* the small pieces fill the room that is left, longest first, each where it
  fits best.

The plan is a list of rank intervals; a piece finds its sequence by its rank.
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

CAPACITY = 2048
GROUPS = 512


def _fullest(sizes: list[int], free: list[int], room: int) -> dict[int, int]:
    """How many of each group to take so that their sizes fill ``room`` as far as possible."""
    reached, steps = 1, []
    within = (1 << room + 1) - 1
    for group, size in enumerate(sizes):
        for _ in range(min(free[group], room // size)):
            steps.append((group, reached))
            more = (reached | reached << size) & within
            if more == reached:
                steps.pop()
                break
            reached = more
        if reached >> room:
            break
    total, taken = reached.bit_length() - 1, {}
    for group, before in reversed(steps):
        if not before >> total & 1:
            taken[group] = taken.get(group, 0) + 1
            total -= sizes[group]
    return taken


class SequencePlan:
    """Places for pieces, given how many there are of each length.

    A piece's rank counts all longer pieces and those of its own length before
    it. ``first`` has the first rank of each interval; the piece of that rank
    lies in ``sequence`` at ``offset``, the next one in the next sequence, and
    so on.
    """

    def __init__(self, counts: np.ndarray, groups: int = GROUPS):
        self.capacity = len(counts) - 1
        self.base = np.concatenate([np.cumsum(counts[::-1])[::-1][1:], [0]])
        self.counts, self.n_sequences, self.places = counts, 0, []
        self.room: list[list[tuple[int, int]]] = [[] for _ in counts]
        small = self.capacity // 16
        self._place_large(groups, small)
        for length in range(small, 0, -1):
            self._place_small(length, int(counts[length]))
        places = np.array(sorted(self.places), np.int64).reshape(-1, 3)
        self.first, self.sequence, self.offset = places.T.copy()

    def _place_large(self, groups: int, small: int) -> None:
        total = int(self.counts[small + 1:].sum())
        edges = np.unique(np.arange(groups + 1) * total // groups)
        longest = self.capacity - np.searchsorted(np.cumsum(self.counts[::-1]), edges[:-1], side="right")
        keep = np.concatenate([[True], longest[1:] != longest[:-1]]) if len(longest) else np.zeros(0, bool)
        sizes, rank = longest[keep].tolist(), edges[:-1][keep].tolist()
        free = np.diff([*rank, total]).tolist()
        while sizes:
            if not free[0]:
                del sizes[0], free[0], rank[0]
                continue
            free[0] -= 1
            taken = _fullest(sizes, free, self.capacity - sizes[0])
            free[0] += 1
            taken[0] = taken.get(0, 0) + 1
            times = min(free[group] // n for group, n in taken.items())
            slots = []
            for group, n in sorted(taken.items()):
                slots += [rank[group] + k * times for k in range(n)]
                rank[group] += n * times
                free[group] -= n * times
            self._substitute(slots, times)

    def _substitute(self, slots: list[int], times: int) -> None:
        """Give ``times`` sequences actual pieces, from each slot's rank on."""
        starts = self.base[self.counts > 0]
        cuts = {0, times}
        for slot in slots:
            cuts.update((starts[(starts > slot) & (starts < slot + times)] - slot).tolist())
        cuts = sorted(cuts)
        upper = np.cumsum(self.counts[::-1])
        for a, b in zip(cuts, cuts[1:]):
            used = 0
            for slot in slots:
                self.places.append((slot + a, self.n_sequences + a, used))
                used += self.capacity - int(np.searchsorted(upper, slot + a, side="right"))
            self.room[self.capacity - used].append((self.n_sequences + a, b - a))
        self.n_sequences += times

    def _place_small(self, length: int, left: int) -> None:
        rank = int(self.base[length])

        def fill(sequence: int, bins: int, room: int, each: int) -> None:
            nonlocal rank, left
            for k in range(each):
                self.places.append((rank, sequence, self.capacity - room + k * length))
                rank += bins
            left -= bins * each
            self.room[room - each * length].append((sequence, bins))

        for room in range(length, self.capacity + 1):
            each, runs = room // length, self.room[room]
            while left and runs:
                sequence, bins = runs.pop()
                full = min(bins, left // each)
                if full:
                    fill(sequence, full, room, each)
                if left and full < bins:
                    fill(sequence + full, 1, room, left)
                    full += 1
                if full < bins:
                    runs.append((sequence + full, bins - full))
            if not left:
                return
        each = self.capacity // length
        if full := left // each:
            self.n_sequences += full
            fill(self.n_sequences - full, full, self.capacity, each)
        if left:
            self.n_sequences += 1
            fill(self.n_sequences - 1, 1, self.capacity, left)

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces, by length and rank among those of the same length."""
        rank = self.base[length] + rank
        at = np.searchsorted(self.first, rank, side="right") - 1
        return self.sequence[at] + rank - self.first[at], self.offset[at]


def cut_documents(docs: DataFrame, tokenizer: str | None, capacity: int, end_id: int, keep_ids: bool) -> DataFrame:
    """A row for each piece of each document, with its rank among the pieces of its length and task."""
    description = tokenizer_json(tokenizer)

    def cut(batches):
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in slices(batches, "text"):
            ids, bounds = encoder(description).encode(*utf8(batch.column(1)))
            total = np.diff(bounds) + 1
            flat = np.full(total.sum(), end_id, "<u4")
            kept = np.ones(len(flat), bool)
            kept[np.cumsum(total) - 1] = False
            flat[kept] = ids
            pieces = -(-total // capacity)
            doc = np.repeat(np.arange(len(total)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            head = total - (pieces - 1) * capacity
            length = np.where(piece == 0, head[doc], capacity)
            start = np.where(piece == 0, 0, head[doc] + (piece - 1) * capacity)
            ends = np.cumsum(length)
            data = memoryview(flat).cast("B")
            sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip((ends - length).tolist(), ends.tolist())]
            order = np.argsort(length, kind="stable")
            _, first, n = np.unique(length[order], return_index=True, return_counts=True)
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order)) - np.repeat(first, n) + seen[length[order]]
            seen += np.bincount(length, minlength=capacity + 1)
            columns = {"doc_id": batch.column(0).take(pa.array(doc)), "piece": piece.astype(np.int32), "start": start,
                       "length": length, "ids_crc32": np.array(sums, np.int64), "task": np.full(len(doc), task, np.int32), "in_task": rank}
            if keep_ids:
                columns["ids"] = pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), flat.astype(np.int32))
            yield pa.record_batch(columns)

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, task int, in_task bigint"
    rows = docs.select(F.col("doc_id").cast("bigint"), "text")
    return rows.mapInArrow(cut, schema + ", ids array<int>" * keep_ids)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY, end_id: int = 0,
                   keep_ids: bool = False) -> DataFrame:
    """Pack all texts, each followed by ``end_id``, into as few sequences of at most ``capacity`` tokens as it can.

    docs needs ``doc_id`` and ``text``; other columns are ignored, null texts
    count as empty, and a repeated row is packed again. Returns a row for each
    piece: doc_id, piece, start (the document's ids before it), length,
    ids_crc32, sequence_id, offset and, with ``keep_ids``, the ids. A document
    longer than ``capacity`` has a first piece that may be shorter and full
    ones after it. An empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = shared_path(spark, "packing", new_run_id())
    cut_documents(docs, tokenizer, capacity, end_id, keep_ids).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranks = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in by_task.groupBy("length").agg(F.sum("n")).collect():  # one row for each length
        counts[length] = n
    plan = spark.sparkContext.broadcast(SequencePlan(counts))
    kept = [c for c in ("doc_id", "piece", "start", "length", "ids_crc32", "ids") if c in pieces.columns]

    def place(batches):
        for batch in batches:
            sequence, offset = plan.value.place(batch["length"].to_numpy(), batch["rank"].to_numpy())
            yield pa.record_batch({c: batch[c] for c in kept} | {"sequence_id": sequence, "offset": offset})

    ranked = pieces.join(ranks, ["length", "task"]).withColumn("rank", F.col("before") + F.col("in_task"))
    schema = ", ".join(f"{c} {pieces.schema[c].dataType.simpleString()}" for c in kept)
    return ranked.select(*kept, "rank").mapInArrow(place, f"{schema}, sequence_id bigint, offset bigint")


def packed_sequences(pieces: DataFrame) -> DataFrame:
    """sequence_id and all its ids in order, from ``pack_documents(..., keep_ids=True)``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(F.flatten(parts["ids"]).alias("ids"))


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the ``documents`` in ``folder`` into sequences of 2,048 tokens."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
