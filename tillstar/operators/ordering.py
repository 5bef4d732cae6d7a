"""Global ordering without a single-partition window.

A window with ``ORDER BY`` but no ``PARTITION BY`` moves every row into one
task. These operators instead range-partition the rows on the sort key (with
a tie-breaker, so equal sort values still spread evenly), work within each
range partition, and stitch neighbouring partitions through a table with one
row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from tillstar.session import checkpoint_root

_PART = "_range_part"


def _range_partitioned(df: DataFrame, order: Sequence[str | Column],
                       partitions: int | None) -> DataFrame:
    n = partitions or max(df.sparkSession.sparkContext.defaultParallelism,
                          int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # Range bounds are sampled anew whenever the plan runs, so both uses must read one stored result.
    checkpoint_root(df.sparkSession)
    return df.repartitionByRange(n, *order).withColumn(_PART, F.spark_partition_id()).checkpoint()


def global_row_number(df: DataFrame, order: Sequence[str | Column], alias: str = "row_number",
                      partitions: int | None = None) -> DataFrame:
    """Number all rows 1..n in the given order (the order must be total).

    Each range partition numbers its own rows; a per-partition count table
    (one row per partition, so its size is bounded by the partition count)
    gives each partition its offset.
    """
    parted = _range_partitioned(df, order, partitions)
    local = F.row_number().over(Window.partitionBy(_PART).orderBy(*order))
    numbered = parted.withColumn("_local", local)
    counts = parted.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(
            Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    joined = numbered.join(F.broadcast(offsets.select(_PART, "_offset")),
                           _PART)
    return joined.withColumn(alias, F.col("_offset") + F.col("_local")).drop(
        _PART, "_local", "_offset")


def next_in_order(df: DataFrame, value: str, tie_breaker: str, alias: str,
                  partitions: int | None = None) -> DataFrame:
    """Attach to each row the ``value`` of the following row in global order.

    Rows are ordered by ``value`` then ``tie_breaker``; the very last row
    gets null. Within a range partition ``lead`` supplies the next value; a
    partition's last row takes the first value of the next non-empty
    partition from a one-row-per-partition table.
    """
    order = [value, tie_breaker]
    parted = _range_partitioned(df, order, partitions)
    within = F.lead(value).over(Window.partitionBy(_PART).orderBy(*order))
    with_next = parted.withColumn(alias, within)
    firsts = parted.groupBy(_PART).agg(F.min(value).alias("_first"))
    following = firsts.withColumn("_following", F.lead("_first").over(Window.orderBy(_PART)))
    joined = with_next.join(
        F.broadcast(following.select(_PART, "_following")), _PART)
    return joined.withColumn(alias, F.coalesce(F.col(alias), F.col("_following"))).drop(
        _PART, "_following")


def running_total(df: DataFrame, order: Sequence[str | Column], measure: str, position: str, before: str,
                  partitions: int | None = None) -> DataFrame:
    """Add each row's ``position`` from 1 in the given total order, and ``before``, the sum of ``measure`` over all earlier rows.

    Each range partition adds up its own rows; a table with one row per
    partition gives the count and sum of all partitions before it.
    """
    parted = _range_partitioned(df, order, partitions)
    own = Window.partitionBy(_PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.col(measure).cast("decimal(38,2)")
    earlier = Window.orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    parts = parted.groupBy(F.col(_PART).alias("_of")).agg(F.count(F.lit(1)).alias("_n"), F.sum(total).alias("_sum"))
    parts = parts.select("_of", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("_n", "_sum")))
    summed = parted.withColumns({"_row": F.count(F.lit(1)).over(own), "_upto": F.sum(total).over(own)}).join(F.broadcast(parts), F.col(_PART) == F.col("_of"))
    value = F.coalesce(total, F.lit(0))
    return summed.select(*df.columns, (F.col("_n_before") + F.col("_row")).alias(position),
                         (F.col("_sum_before") + F.coalesce("_upto", F.lit(0)) - value).cast("decimal(38,2)").alias(before))


def with_previous(df: DataFrame, key: str, order: Sequence[str], alias: str, partitions: int | None = None) -> DataFrame:
    """Attach to each row, as the struct ``alias``, the row just before it among those with its ``key``; null for the first.

    All rows are sorted by key and ``order`` into range partitions, so the rows
    of one frequent key spread over many tasks. A partition's first row takes
    the last row of the partition before it.
    """
    parted = _range_partitioned(df, [key, *order], partitions)
    row = F.struct(*df.columns)
    within = parted.withColumn(alias, F.lag(row).over(Window.partitionBy(_PART).orderBy(key, *order)))
    lasts = parted.groupBy(F.col(_PART).alias("_of")).agg(F.max_by(row, F.struct(key, *order)).alias("_last"))
    lasts = lasts.select("_of", F.lag("_last").over(Window.orderBy("_of")).alias("_last"))
    joined = within.join(F.broadcast(lasts), F.col(_PART) == F.col("_of")).withColumn(alias, F.coalesce(alias, "_last"))
    return joined.select(*df.columns, F.when(F.col(alias)[key] == F.col(key), F.col(alias)).alias(alias))


def equal_groups(position: Column | str, n_rows: Column | str, groups: int = 5) -> Column:
    """Group number 1..groups of a 1-based position among ``n_rows`` rows.

    Groups are as equal in size as possible, larger groups first (as SQL's
    ``NTILE`` assigns them).
    """
    p = (F.col(position) if isinstance(position, str) else position) - 1
    n = F.col(n_rows) if isinstance(n_rows, str) else n_rows
    q = F.floor(n / groups)
    r = n % groups
    big = r * (q + 1)
    return (F.when(p < big, F.floor(p / (q + 1)))
            .otherwise(r + F.floor((p - big) / q)) + 1).cast("int")
