"""Periodic runs in texts: stretches in which the same few words come again and again.

A run is a longest stretch of words that repeats with a smallest period. Each
one holds a Lyndon root, a period's worth of words that is smaller than all of
its own endings, in one of two orders of the words: a given one or its
reverse. So all runs are found from the longest Lyndon word at each position
in both orders (its Lyndon array):

1. Phase one of Baier's suffix sorting groups the suffixes of a text. When it
   ends, each group's common context is the longest Lyndon word at its
   suffixes, so the Lyndon array is read off directly; no suffix array is built.
2. Each Lyndon word is extended to both sides as far as the words one period
   apart are equal. If the stretch is long enough, it is a run.

Only long runs are asked for, at least ``MIN_TIMES`` periods and ``MIN_WORDS``
words. All but the last two positions of such a run begin three words that
occur at least three times in the text. Stretches without such triples can
hold no part of a run and are left out beforehand, which loses nothing.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.text_arrays import runs_of, slices, span_hashes, utf8

MIN_WORDS = 6
MIN_TIMES = 4
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_TRIPLE = 3


def lyndon_array(ranks: list[int]) -> list[int]:
    """The length of the longest Lyndon word at each position, by phase one of Baier's suffix sorting.

    Groups of suffixes are taken from the largest to the smallest. A suffix of
    the current group follows, behind larger ones at most, the nearest suffix
    to its left that is in a smaller group. That one's context grows by the
    current context, once for each suffix that follows it, so it moves to a new
    group just above its own; the more it grows, the higher.
    """
    groups: dict[int, list[int]] = {}
    for k, rank in enumerate(ranks):
        groups.setdefault(rank, []).append(k)
    members, length = [groups[rank] for rank in sorted(groups)], [1] * len(groups)
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    above[-1:] = [-1]
    of = [0] * len(ranks)
    for group, suffixes in enumerate(members):
        for k in suffixes:
            of[k] = group
    left, result = list(range(-1, len(ranks) - 1)), [0] * len(ranks)  # 0: not taken yet
    current = len(members) - 1
    while current >= 0:
        size = length[current]
        here = [k for k in members[current] if of[k] == current]
        for k in here:
            result[k] = size
        grown: dict[int, int] = {}
        for k in here:
            at = left[k]
            while at >= 0 and result[at]:
                at = left[at]
            while k != at:  # later searches go straight there
                left[k], k = at, left[k]
            if at >= 0:
                grown[at] = grown.get(at, 0) + 1
        moves: dict[tuple[int, int], list[int]] = {}
        for k, times in grown.items():
            moves.setdefault((of[k], -times), []).append(k)
        for (group, times), suffixes in sorted(moves.items()):  # each goes directly above its old group
            new, upper = len(members), above[group]
            members.append(suffixes)
            length.append(length[group] - times * size)
            below.append(group)
            above.append(upper)
            above[group] = below[upper] = new
            for k in suffixes:
                of[k] = new
        current = below[current]
    return result


def _equal_ahead(words: np.ndarray, a: int, b: int, step: int) -> int:
    """How many words from ``a`` on equal those from ``b`` on, a < b, to the right (step 1) or to the left (-1)."""
    most, done, width = len(words) - b if step > 0 else a + 1, 0, 8
    while done < most:
        width = min(width, most - done)
        if step > 0:
            differs = words[a + done:a + done + width] != words[b + done:b + done + width]
        else:
            differs = (words[a - done - width + 1:a - done + 1] != words[b - done - width + 1:b - done + 1])[::-1]
        first = int(differs.argmax())
        if differs[first]:
            return done + first
        done, width = done + width, 2 * width
    return done


def periodic_runs(ranks: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of all long runs of a sequence of numbers, by start, then period."""
    found, n = set(), len(ranks)
    for order in (ranks, -ranks):
        periods = np.array(lyndon_array(order.tolist()), np.int64)
        # The first root of a run of four periods is followed by two whole copies of itself.
        starts = np.flatnonzero(np.arange(n) + 3 * periods <= n)
        p = periods[starts]
        starts = starts[(ranks[starts] == ranks[starts + p]) & (ranks[starts] == ranks[starts + 2 * p])]
        ends: dict[int, int] = {}
        for start in starts.tolist():
            period = int(periods[start])
            if start + period < ends.get(period, 0):
                continue  # within a run already found
            end = start + period + _equal_ahead(ranks, start, start + period, 1)
            begin = start - _equal_ahead(ranks, start - 1, start + period - 1, -1)
            ends[period] = end
            if end - begin >= max(MIN_WORDS, MIN_TIMES * period):
                found.add((begin, end - begin, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _likely_stretches(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray) -> list[list[tuple[int, int]]]:
    """For each text, the stretches of words in which long runs can lie."""
    triples = runs_of(span_hashes(data, starts, ends), _TRIPLE)
    found = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a < MIN_WORDS:
            found.append([])
            continue
        own = triples[a:b - _TRIPLE + 1]
        ranked = np.sort(own)
        often = ranked[2:][ranked[2:] == ranked[:-2]]  # at least three times
        flags = np.zeros(len(own) + 2, np.int8)
        if len(often):
            flags[1:-1] = often[np.minimum(np.searchsorted(often, own), len(often) - 1)] == own
        edges = np.flatnonzero(np.diff(flags))
        found.append([(int(x), int(y) + _TRIPLE - 1) for x, y in zip(edges[::2], edges[1::2]) if y - x > MIN_WORDS - _TRIPLE])
    return found


def _word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of each word, and each text's bounds in words."""
    inside = np.ones(256, bool)
    inside[[0x20, *range(0x09, 0x0E)]] = False
    inside = inside[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    filled = bounds[:-1] < bounds[1:]
    before[bounds[:-1][filled]] = False
    after[bounds[1:][filled] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, bounds)


def _runs_of_texts(column: pa.Array) -> list[tuple[list[bytes], list[tuple[int, int, int]]]]:
    """Each text's words and its long runs."""
    data, bounds = utf8(column)
    starts, ends, in_words = _word_spans(data, bounds)
    found, raw = [], data.tobytes()
    for k, stretches in enumerate(_likely_stretches(data, starts, ends, in_words)):
        words, runs = _WORD.findall(raw, int(bounds[k]), int(bounds[k + 1])), []
        for a, b in stretches:
            ranks: dict[bytes, int] = {}
            numbers = np.array([ranks.setdefault(word, len(ranks)) for word in words[a:b]], np.int64)
            runs += [(a + start, length, period) for start, length, period in periodic_runs(numbers)]
        found.append((words, sorted(runs, key=lambda run: (run[0], run[2]))))
    return found


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words without those that only repeat an earlier period of a run."""
    if not runs:
        return b" ".join(words)
    depth = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        depth[start + period] += 1
        depth[start + length] -= 1
    return b" ".join(words[k] for k in np.flatnonzero(np.cumsum(depth[:-1]) == 0).tolist())


_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def find_runs(docs: DataFrame) -> DataFrame:
    """doc_id, runs (start, length and period in words, by start and period) and the text without repeats of each row.

    Words are separated by ASCII white space and compared exactly; texts are
    treated whole, however long they are. In ``collapsed``, one space joins the
    words that stay. A null or empty text has no runs and collapses to an empty
    one. Repeated rows and null ids are kept; other columns are ignored.
    """
    def find(batches):
        for batch in slices(batches, "text"):
            found = _runs_of_texts(batch.column(1))
            yield pa.record_batch({
                "doc_id": batch.column(0),
                "runs": pa.array([[dict(zip(("start", "length", "period"), run)) for run in runs] for _, runs in found], _RUNS),
                "collapsed": pa.array([collapsed(words, runs).decode() for words, runs in found], pa.string())})

    return docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), "text").mapInArrow(
        find, "doc_id bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """Each row's number of runs, its longest run, and hashes of all runs and of the collapsed text."""
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    return (found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"), F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256")))
