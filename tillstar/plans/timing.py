"""Sale-time sequence queries: the next sale of every sale, and gap medians."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillstar.operators.ordering import next_in_order
from tillstar.plans.star import StarSchema


def next_event_time_of(date_times: DataFrame) -> DataFrame:
    """Each sale time with the next sale time in global order and the gap in seconds."""
    rows = date_times.select("date_uuid", "date_time")
    nxt = next_in_order(rows, "date_time", "date_uuid", "next_time")
    gap = F.timestamp_diff("MICROSECOND", F.col("date_time"), F.col("next_time")) / 1e6
    return nxt.select("date_uuid", "date_time", "next_time", gap.cast("double")
                      .alias("gap_seconds"))


def next_event_time(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Give every sale time the next sale time in global time order and the gap to it."""
    return next_event_time_of(StarSchema(spark, raw_folder).date_times)


def approx_sales_velocity_median(spark: SparkSession, raw_folder: str,
                                 accuracy: int = 10_000) -> DataFrame:
    """Approximate median gap between consecutive sales per year of the earlier sale.

    ``percentile_approx`` keeps a bounded sketch per year, so its rank error is
    about 1/accuracy of the year's gaps whatever their number.
    """
    gaps = next_event_time_of(StarSchema(spark, raw_folder).date_times)
    return (gaps.filter(F.col("gap_seconds").isNotNull())
            .groupBy(F.year("date_time").alias("year"))
            .agg(F.percentile_approx("gap_seconds", 0.5, accuracy).alias("median_gap_seconds")))
