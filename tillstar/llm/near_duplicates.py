"""Near-duplicate documents: an exact similarity join on word shingles.

A document is the set of its runs of five words. All sets are sorted in one
order, rare shingles first; two sets that are similar enough then share one of
their first shingles, the prefix.

1. Documents with the same prefix and size collapse into one group.
2. Groups that share a prefix shingle are found by that shingle.
3. The groups expand into their members, one for each distinct set, and pairs
   of members are verified on their whole sets.

Many near copies of one text would make a number of pairs that grows with its
square. Members that share a shingle are therefore first compared with a few of
them only, which links most. Pairs whose parity bits show that they differ too
much are left out before any whole set is moved. Then every pair that shares a shingle and is not
yet linked, directly or through others, is compared: no link between
components is lost.
"""

from __future__ import annotations

from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.llm.text_arrays import SPACED_WORDS, mixed, runs_of, slices, utf8, words
from tillstar.operators.graph import connected_components
from tillstar.session import checkpoint_root, new_run_id, shared_path

SHINGLE_WORDS = 5
MIN_PERCENT = 75
#: A shingle is frequent if it lies in one of so many texts of a task.
FREQUENT_SHARE = 2000
_SKETCH_BITS = 22
_FILTER_BITS = 24
_ORDERS = 4
_PARITY_WORDS = 8
#: The weight of a whole prefix, which members of one group share.
_WHOLE = 1 << 30
_FACTS = ("steps", "rare", "n_shared", "most")
_SHORT_LIVED = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def short_lived_shuffles(spark: SparkSession):
    """Shuffle files go as soon as their query ends, so many steps need no more disk than the largest."""
    before = spark.conf.get(_SHORT_LIVED, "false")
    spark.conf.set(_SHORT_LIVED, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHORT_LIVED, before)


def _distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values; for short arrays several times as fast as ``np.unique``."""
    values = np.sort(values)
    first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=first[1:])
    return values[first]


def _shingles(data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """The hashes of each text's shingles, in order and with repeats."""
    hashes, _, _, docs = words(data, bounds, SPACED_WORDS)
    runs, found = runs_of(hashes, SHINGLE_WORDS), []
    for a, b in zip(docs[:-1].tolist(), docs[1:].tolist()):
        if b - a >= SHINGLE_WORDS:
            found.append(runs[a:b - SHINGLE_WORDS + 1])
        else:  # fewer words are one shingle
            found.append(runs_of(hashes[a:b], b - a) ^ np.uint64(b - a) if b > a else hashes[:0])
    return found


def frequent_shingles(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that lie in many texts, and the logarithm of about how many.

    There are at most ``FREQUENT_SHARE`` times as many of them as a text has
    shingles on average, however large the corpus is. They affect only the
    order of shingles, and so how many pairs are compared.
    """
    def count(batches):
        counts, found, texts = np.zeros(1 << _SKETCH_BITS, np.int32), {}, 0
        for batch in slices(batches, "text"):
            sets = [_distinct(s) for s in _shingles(*utf8(batch.column(0)))]
            texts += len(sets)
            every = np.concatenate(sets)
            cells = (every >> np.uint64(64 - _SKETCH_BITS)).astype(np.int64)
            np.add.at(counts, cells, np.int32(1))
            often = counts[cells] >= max(7, texts // FREQUENT_SHARE)
            found.update(zip(every[often].tolist(), counts[cells[often]].tolist()))
        rows = [(s, n) for s, n in found.items() if n >= max(7, texts // FREQUENT_SHARE)]
        hashes, n = zip(*rows) if rows else ((), ())
        yield pa.record_batch({"shingle": np.array(hashes, np.uint64).view(np.int64), "n": np.array(n, np.int64)})

    table = docs.select("text").mapInArrow(count, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n")).toArrow()
    shingles, n = table["shingle"].to_numpy().view(np.uint64), table["n"].to_numpy()
    order = np.argsort(shingles)
    return shingles[order], np.log2(n[order]).astype(np.uint64)


class ShingleOrder:
    """Sortable 64-bit keys of shingles: how frequent it is in the first byte, its hash in the others."""

    def __init__(self, shingles: np.ndarray, levels: np.ndarray):
        self.shingles, self.levels = shingles, levels
        self.first_bits = np.zeros(1 << 20, bool)
        self.first_bits[shingles >> np.uint64(44)] = True

    def key_sets(self, data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
        """Each text's sorted distinct keys."""
        sets = _shingles(data, bounds)
        every = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
        keys = every >> np.uint64(8)
        likely = np.flatnonzero(self.first_bits[every >> np.uint64(44)])
        if len(likely):
            at = np.minimum(np.searchsorted(self.shingles, every[likely]), len(self.shingles) - 1)
            level = np.where(self.shingles[at] == every[likely], self.levels[at], np.uint64(0))
            keys[likely] |= level << np.uint64(56)
        ends = np.cumsum([len(s) for s in sets])
        return [_distinct(keys[b - len(s):b]) for s, b in zip(sets, ends)]


def _mark(keys: np.ndarray) -> int:
    """One number for a set or a prefix."""
    return int(mixed(np.array([mixed(keys + np.uint64(1)).sum(dtype=np.uint64) ^ np.uint64(len(keys))]))[0].view(np.int64))


def _parities(sets: list[np.ndarray]) -> pa.Array:
    """For each set, 512 bits: whether an odd number of its keys falls on each.

    Keys that two sets share cancel out, so the bits in which the sets differ
    are at most as many as the keys that only one of them has.
    """
    bits = 64 * _PARITY_WORDS
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    spot = (mixed(np.concatenate(sets)) % np.uint64(bits)).astype(np.int64)
    odd = np.bincount(owner * bits + spot, minlength=len(sets) * bits) & 1
    packed = np.packbits(odd.astype(np.uint8)).view(np.int64)
    return pa.ListArray.from_arrays(np.arange(0, len(packed) + 1, _PARITY_WORDS, dtype=np.int32), packed)


def document_sets(docs: DataFrame, order, percent: int) -> DataFrame:
    """doc_id, n_shingles, the set's mark, its group (prefix and size), its parity bits, and the prefix with its steps and its number of rare shingles."""
    def steps(prefix: np.ndarray) -> int:
        """The upper 16 bits of the keys that end each quarter of the prefix."""
        if len(prefix) == 0:
            return 0
        ends = prefix[[-(-k * len(prefix) // 4) - 1 for k in (1, 2, 3, 4)]] >> np.uint64(48)
        return int((ends << np.array([48, 32, 16, 0], np.uint64)).sum(dtype=np.uint64).view(np.int64))

    def build(batches):
        for batch in slices(batches, "text"):
            sets = order.value.key_sets(*utf8(batch.column(1)))
            prefixes = [s[:len(s) + (-percent * len(s) // 100) + 1] if len(s) else s for s in sets]
            bounds = np.concatenate([[0], np.cumsum([len(p) for p in prefixes])]).astype(np.int32)
            yield pa.record_batch({
                "doc_id": batch.column(0), "n_shingles": np.array([len(s) for s in sets], np.int64),
                "member": np.array([_mark(s) for s in sets], np.int64),
                "grouped": np.array([_mark(np.append(p, np.uint64(len(s)))) for p, s in zip(prefixes, sets)], np.int64),
                "parity": _parities(sets), "steps": np.array([steps(p) for p in prefixes], np.int64),
                "rare": np.array([np.searchsorted(p, np.uint64(1 << 56)) for p in prefixes], np.int32),
                "prefix": pa.ListArray.from_arrays(bounds, np.concatenate(prefixes).view(np.int64))})

    return docs.mapInArrow(build, "doc_id bigint, n_shingles bigint, member bigint, grouped bigint, parity array<bigint>, steps bigint, rare int, prefix array<bigint>")


def _is_frequent() -> Column:
    return (F.shiftrightunsigned("shingle", 56) > 0) & (F.col("weight") < _WHOLE)


def _shared_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """(shingle, member, n_shingles, weight) for all members of groups that share a prefix shingle with another member.

    Shingles that lie in the same groups, as those of a shared passage do, are
    one row with their number as its ``weight``.

    Each row also has what ``_candidates`` needs to know of the member's group:
    ``steps`` of the prefix, how many ``rare`` shingles it has, ``n_shared``,
    how many of its shingles other groups share, and ``most``, the size of the
    largest set that can be similar to it and need not meet it elsewhere.

    What sets of two groups have in common is never among the shingles that only
    one group has, so the others of either set must be enough. A prefix with a
    frequent shingle also holds all rare ones of its set. Sets that share a rare
    one meet there, so where a frequent one brings them together, only the
    frequent ones count.
    """
    postings = sets.select("grouped", F.explode("prefix").alias("shingle"))
    frequent = F.shiftrightunsigned("shingle", 56) > 0  # known to be shared, so never brought together in one task
    alike = Window.partitionBy("shingle")
    rare = (postings.filter(~frequent).select("*", F.min("grouped").over(alike).alias("a"), F.max("grouped").over(alike).alias("b"))
            .filter("a != b").select("grouped", "shingle"))
    shared = rare.union(postings.filter(frequent)).distinct().checkpoint()
    places = [F.bit_xor(F.xxhash64(F.lit(k), "grouped")).alias(f"places{k}") for k in range(2)]
    passages = shared.groupBy("shingle").agg(*places).groupBy("places0", "places1", frequent.alias("frequent")).agg(
        F.min("shingle").alias("shingle"), F.count("*").cast("int").alias("weight")).select("shingle", "weight")
    facts = shared.groupBy("grouped").agg(F.count("*").cast("int").alias("n_shared"))
    members = sets.filter("n_shingles > 0").select("grouped", "member", "n_shingles", "steps", "rare").distinct().join(facts, "grouped", "left")
    several = members.groupBy("grouped").agg(F.min("member").alias("a"), F.max("member").alias("b")).filter("a != b")
    # Members of one group share the whole prefix: its weight alone is enough.
    known = _FACTS[:-1]
    rows = (shared.join(passages, "shingle").join(members, "grouped").select("shingle", "member", "n_shingles", "weight", *known)
            .union(members.join(several, "grouped").select("grouped", "member", "n_shingles", F.lit(_WHOLE), *known)))
    apart = F.when(F.col("weight") == _WHOLE, 0).when(_is_frequent(), F.greatest("rare", _own(percent))).otherwise(_own(percent))
    return rows.withColumn("most", F.floor((100 * F.col("n_shingles") - (100 + percent) * apart) / percent))


def _open_rows(rows: DataFrame) -> DataFrame:
    """The rows whose shingle may bring them together with a similar set of another component.

    Of each shingle's other components, only the smallest set and the largest
    ``most`` are looked at, so no pairs are made for this.
    """
    each = rows.groupBy("shingle", "component").agg(F.min("n_shingles").alias("n"), F.max("most").alias("m"))
    ends = each.groupBy("shingle").agg(F.min("n").alias("n1"), F.min_by("component", "n").alias("c_n"), F.max("m").alias("m1"), F.max_by("component", "m").alias("c_m"))
    others = each.join(ends, "shingle").groupBy("shingle", "n1", "c_n", "m1", "c_m").agg(
        F.min(F.when(F.col("component") != F.col("c_n"), F.col("n"))).alias("n2"), F.max(F.when(F.col("component") != F.col("c_m"), F.col("m"))).alias("m2"))
    smallest = F.when(F.col("component") == F.col("c_n"), F.col("n2")).otherwise(F.col("n1"))
    most = F.when(F.col("component") == F.col("c_m"), F.col("m2")).otherwise(F.col("m1"))
    return rows.join(others, "shingle").filter((smallest <= F.col("most")) & (F.col("n_shingles") <= most)).select(*rows.columns)


def _own(percent: int, side: str = "") -> Column:
    """How many shingles of a prefix no other group shares: few if a set lies in the middle of its near copies."""
    n = F.col(f"n{side}" if side else "n_shingles")
    return n - F.ceil(percent * n / 100) + 1 - F.col(f"n_shared{side}")


def _needed(percent: int) -> Column:
    """How many prefix shingles two similar sets share at least.

    What they have in common lies in the part of the order that both prefixes
    cover, or behind it. Of either set, only so many shingles lie behind it:
    its size less the quarters of its own prefix that end before the other one's.
    """
    both = F.ceil(percent * (F.col("n_a") + F.col("n_b")) / (100 + percent))
    step = lambda side, k: F.shiftrightunsigned(f"steps_{side}", 16 * (4 - k)).bitwiseAND(0xFFFF)
    needed = [F.lit(1), both - F.ceil(percent * F.greatest("n_a", "n_b") / 100) + 1]
    for one, other in ("ab", "ba"):
        n = F.col(f"n_{one}")
        prefix, covered = n - F.ceil(percent * n / 100) + 1, F.lit(0)
        for k in (1, 2, 3, 4):
            covered = F.when(step(one, k) < step(other, 4), F.ceil(k * prefix / 4)).otherwise(covered)
        needed.append(both - n + covered)
    return F.greatest(*needed)


def _candidates(rows: DataFrame, others: DataFrame, percent: int, once: bool = False) -> DataFrame:
    """Pairs (a, b) of members in different components that may be similar, and what only one of each has (own_a, own_b).

    ``once`` says that every pair comes up in both orders.

    Much is known from the members' groups before their rows are paired; see
    ``_shared_shingles``.
    """
    frequent = _is_frequent()
    alike = (F.col("component") != F.col("c_b")) & (F.col("n_a") <= F.col("most_b")) & (F.col("n_b") <= F.col("most_a"))
    alike &= (F.col("weight") == _WHOLE) | (F.least("n_shared_a", "n_shared_b") >= _needed(percent))
    if once:
        alike &= F.col("a") < F.col("b")
    rows = rows.withColumnsRenamed({"member": "a", "n_shingles": "n_a", **{c: f"{c}_a" for c in _FACTS}})
    ordered = F.col("a") < F.col("b")  # each pair is turned to have the smaller member first
    kept = ("n", "steps", "rare", "n_shared")
    pairs = rows.join(others, "shingle").filter(alike).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), F.when(frequent, F.col("weight")).otherwise(0).alias("frequent"), "weight",
        *(F.when(ordered, F.col(f"{c}_{x}")).otherwise(F.col(f"{c}_{y}")).alias(f"{c}_{x}") for c in kept for x, y in ("ab", "ba")))
    counted = pairs.groupBy("a", "b").agg(F.sum("frequent").alias("frequent"), F.sum(F.col("weight").cast("bigint") - F.col("frequent")).alias("rarely"),
                                          *(F.first(f"{c}_{x}").alias(f"{c}_{x}") for c in kept for x in "ab"))
    left = [F.col(f"n_{x}") - F.ceil(percent * F.col(f"n_{x}") / 100) + 1 - F.col(f"rare_{x}") for x in "ab"]  # frequent shingles of each prefix
    common = F.when(F.col("rarely") > 0, F.col("rarely") + F.least(*left)).otherwise(F.col("frequent"))
    return counted.filter(common >= _needed(percent)).select("a", "b", _own(percent, "_a").alias("own_a"), _own(percent, "_b").alias("own_b"))


def _few_for_each(pairs: DataFrame) -> DataFrame:
    """At most four pairs for each member: with the two partners that have the fewest shingles of their own, and with any two."""
    both = pairs.select("a", "b", "own_b").union(pairs.select("b", "a", "own_a"))
    places = [F.xxhash64(F.lit(k), "b") for k in range(2)]
    picks = [F.min_by("b", order) for place in places for order in (place, F.struct("own_b", place))]
    chosen = both.groupBy("a").agg(F.array(*picks).alias("partners")).select("a", F.explode(F.array_distinct("partners")).alias("b"))
    return chosen.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _not_too_different(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Leaves out pairs whose parity bits differ more than similar sets can."""
    marks = sets.groupBy("member").agg(F.first("n_shingles").alias("n"), F.first("parity").alias("p"))
    for side in "ab":
        pairs = pairs.join(marks.select(F.col("member").alias(side), F.col("n").alias(f"n_{side}"), F.col("p").alias(f"p_{side}")), side)
    apart = sum((F.bit_count(F.col("p_a")[k].bitwiseXOR(F.col("p_b")[k])) for k in range(_PARITY_WORDS)), F.lit(0))
    return pairs.filter((100 + percent) * apart <= (100 - percent) * (F.col("n_a") + F.col("n_b"))).select("a", "b")


def _among(ids: DataFrame) -> np.ndarray:
    """A bit for each hash of an id that occurs; its size is fixed, so it can be sent everywhere."""
    spot = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - _FILTER_BITS)
    words = ids.select(spot.alias("spot")).groupBy(F.shiftrightunsigned("spot", 6).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(spot & 63 as int)))").alias("bits"))
    table, found = words.toArrow(), np.zeros(1 << _FILTER_BITS - 6, np.int64)
    found[table["word"].to_numpy()] = table["bits"].to_numpy()
    return found


def _similar(pairs: DataFrame, docs: DataFrame, sets: DataFrame, order, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""
    pairs = _not_too_different(pairs, sets, percent).checkpoint()
    members = pairs.select(F.col("a").alias("member")).union(pairs.select("b")).distinct()
    ids = sets.select("member", "doc_id").join(members, "member").groupBy("member").agg(F.min("doc_id").alias("doc_id")).checkpoint()
    among = docs.sparkSession.sparkContext.broadcast(_among(ids))

    def likely(batches):
        for batch in batches:
            spot = batch.column(2).to_numpy()
            kept = among.value[spot >> 6] >> (spot & 63) & 1 == 1
            yield batch.filter(pa.array(kept)).select([0, 1])

    def keys(batches):
        for batch in slices(batches, "text"):
            found = order.value.key_sets(*utf8(batch.column(1)))
            bounds = np.concatenate([[0], np.cumsum([len(s) for s in found])]).astype(np.int32)
            yield pa.record_batch([batch.column(0), pa.ListArray.from_arrays(bounds, np.concatenate(found).view(np.int64))], names=["member", "keys"])

    spot = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - _FILTER_BITS)
    texts = (docs.select("doc_id", "text", spot.alias("spot")).mapInArrow(likely, "doc_id bigint, text string").join(ids, "doc_id")
             .select("member", "text").mapInArrow(keys, "member bigint, keys array<bigint>").checkpoint())
    sides = [texts.select(F.col("member").alias(c), F.col("keys").alias(f"keys_{c}")) for c in "ab"]
    common = F.size(F.array_intersect("keys_a", "keys_b"))
    both = F.size("keys_a") + F.size("keys_b")
    return pairs.join(sides[0], "a").join(sides[1], "b").filter((100 + percent) * common >= percent * both).select("a", "b").distinct()


def _linked_sets(docs: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """The documents' sets, and the component of each set that has links."""
    spark = docs.sparkSession
    order = spark.sparkContext.broadcast(ShingleOrder(*frequent_shingles(docs)))
    folder = shared_path(spark, "near-duplicates", new_run_id())
    document_sets(docs, order, percent).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    _shared_shingles(sets, percent).write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")

    links = spark.createDataFrame([], "a bigint, b bigint")
    as_other = [F.col(c).alias(n) for c, n in {"member": "b", "n_shingles": "n_b", "component": "c_b", **{c: f"{c}_b" for c in _FACTS}}.items()]
    open_rows, turn, left = shared.withColumn("component", F.col("member")), 0, None
    while True:
        # Compare each member with the first of those that share a shingle, in several orders. Every other order
        # begins in the middle of the near copies, where most of them have a link.
        ranks = []
        for k in range(_ORDERS):
            place = F.xxhash64(F.lit(_ORDERS * turn + k), "member")
            ranks.append(F.min_by(F.struct(*as_other), F.struct(_own(percent), place) if k % 2 else place).alias(f"first{k}"))
        firsts = open_rows.groupBy("shingle").agg(*ranks).select("shingle", F.explode(F.array_distinct(F.array(*(f"first{k}" for k in range(_ORDERS))))).alias("f"))
        pairs = _candidates(open_rows, firsts.select("shingle", "f.*"), percent)
        _similar(_few_for_each(pairs), docs, sets, order, percent).write.parquet(f"{folder}/links{turn}")
        links = links.union(spark.read.parquet(f"{folder}/links{turn}"))
        components = connected_components(links, "a", "b").checkpoint()
        now = (shared.join(components.withColumnRenamed("node", "member"), "member", "left")
               .withColumn("component", F.coalesce("component", "member")))
        open_rows = _open_rows(now).checkpoint()
        sizes = open_rows.groupBy("shingle", "component").agg(F.count("*").cast("double").alias("n")).groupBy("shingle").agg(
            ((F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))) / 2).alias("pairs"), F.sum("n").alias("rows"))
        total, rows = sizes.agg(F.coalesce(F.sum("pairs"), F.lit(0.0)), F.coalesce(F.sum("rows"), F.lit(0.0))).first()
        turn += 1
        # Link through a few as long as that saves much: another turn compares each row with several, too.
        if total <= 3 * _ORDERS * rows or left is not None and total > 0.7 * left:
            break
        left = total
    if total:
        pairs = _candidates(open_rows, open_rows.select("shingle", *as_other), percent, once=True)
        _similar(pairs, docs, sets, order, percent).write.parquet(f"{folder}/rest")
        links = links.union(spark.read.parquet(f"{folder}/rest"))
        components = connected_components(links, "a", "b").checkpoint()
    return sets, components


def near_duplicates(docs: DataFrame, percent: int = MIN_PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id for each row of ``docs``.

    Documents are linked if their sets' intersection has at least ``percent``
    of the size of their union; component_id is the smallest doc_id that links
    lead to, the document's own included. Words are separated by ASCII white
    space and compared without regard to ASCII case; a text of one to four
    words is one shingle. Null texts and texts without words have no shingles
    and no links. Repeated rows are returned as often as they occur; other
    columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    with short_lived_shuffles(spark):
        sets, components = _linked_sets(docs.select(F.col("doc_id").cast("bigint"), "text"), percent)
    found = (sets.select("doc_id", "n_shingles", "member").join(components.withColumnRenamed("node", "member"), "member", "left")
             .withColumn("component", F.coalesce("component", "member")))
    smallest = found.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return found.join(smallest, "component").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("doc_id")).alias("component_id"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all ``documents``."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
