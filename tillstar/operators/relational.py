"""Projection, filtering and grouping operators over whole DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from tillstar.functions import text


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def drop_columns(df: DataFrame, columns: Iterable[str], must_exist: bool = True) -> DataFrame:
    """Drop columns; by default fail when one is missing (Spark would ignore it)."""
    columns = list(columns)
    missing = [c for c in columns if c not in df.columns]
    if missing and must_exist:
        raise ValueError(f"columns not found: {missing}")
    return df.drop(*[c for c in columns if c in df.columns])


def null_sentinels(df: DataFrame, tokens: Sequence[str] = ("NULL",),
                   columns: Iterable[str] | None = None) -> DataFrame:
    """Null every text cell equal to one of ``tokens`` (whole cell, case-sensitive)."""
    targets = set(columns) if columns is not None else set(string_columns(df))
    return df.select(*[text.null_sentinels(c, tokens).alias(c) if c in targets else F.col(c)
                       for c in df.columns])


def null_by_pattern(df: DataFrame, pattern: str,
                    columns: Iterable[str] | None = None) -> DataFrame:
    """Null every text cell in which ``pattern`` finds a match."""
    targets = set(columns) if columns is not None else set(string_columns(df))
    return df.select(*[text.null_if_matches(c, pattern).alias(c) if c in targets else F.col(c)
                       for c in df.columns])


def drop_incomplete_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows holding a null in any of ``columns`` (all columns by default)."""
    return df.dropna(how="any", subset=list(columns) if columns else None)


def top_k(df: DataFrame, order: Sequence[Column], k: int | None) -> DataFrame:
    """Sort and keep the first ``k`` rows (all rows when ``k`` is None)."""
    ordered = df.orderBy(*order)
    return ordered.limit(k) if k is not None else ordered


def share_of_total(df: DataFrame, measure: str, alias: str = "percentage") -> DataFrame:
    """Add each group's percentage of the total of ``measure``.

    ``df`` holds one row per group (already aggregated), so the window over
    all groups handles a handful of rows, never the raw facts.
    """
    from tillstar.functions.measures import share_percentage
    total = F.sum(measure).over(Window.partitionBy())
    return df.withColumn(alias, share_percentage(F.col(measure), total))


def ranked_top_k(df: DataFrame, order, k: int) -> DataFrame:
    """The first ``k`` rows in a total order, with their ``rank`` from 1."""
    return top_k(df, order, k).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
