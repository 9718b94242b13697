"""Rank publishers by North American sales."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    desc,
    desc_nulls_last,
    first,
    isnotnull,
    isnull,
    sort_array,
    struct,
    try_divide,
    year,
)

from tallyloom.operators.ranking import top_n_per_group


def filter_by_release_year(
    sales: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Filter to an inclusive year range, using dates to allow Parquet predicate pushdown."""
    start_date = datetime.date(first_year, 1, 1)
    end_date = datetime.date(last_year, 12, 31)
    return sales.filter(col("release_date").between(start_date, end_date))


def aggregate_by_publisher_year(sales: DataFrame) -> DataFrame:
    """Aggregate titles, null ``na_sales`` counts and sales by non-null publisher and year."""
    return (
        sales.dropna(subset=["publisher", "release_date"])
        .groupBy("publisher", year("release_date").alias("release_year"))
        .agg(
            F.count("*").alias("titles"),
            count_if(isnull("na_sales")).alias("missing_titles"),
            F.sum("na_sales").alias("na_total"),
            F.sum("total_sales").alias("global_total"),
        )
    )


def get_top_publisher(sales: DataFrame) -> DataFrame:
    """Return at most one row: the top North American publisher, with yearly sales in ``years``.

    Yearly totals are collected into a small array per publisher, so a single pass is enough.
    """
    yearly_totals = struct(
        "release_year", in_millions("na_total"), in_millions("global_total")
    )
    publishers = (
        aggregate_by_publisher_year(sales)
        .groupBy("publisher")
        .agg(
            F.sum("na_total").alias("total_na_sales"),
            F.sum("missing_titles").alias("missing_titles"),
            sort_array(collect_list(yearly_totals)).alias("years"),
        )
    )
    top_publisher = publishers.orderBy(
        desc_nulls_last("total_na_sales"), "publisher"
    ).limit(1)
    return top_publisher.select(
        "publisher", in_millions("total_na_sales"), "missing_titles", "years"
    )


def publisher_year_ranking(sales: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` North American publishers per release year, with market share.

    Each year's market total is a null-publisher subtotal row ranked first, avoiding a second pass.
    """
    group_keys = ["release_year", "publisher"]
    with_subtotals = (
        aggregate_by_publisher_year(sales)
        .filter(isnotnull("na_total"))
        .groupingSets([group_keys, ["release_year"]], *group_keys)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("titles", "missing_titles", "na_total")
            )
        )
    )
    order_by = [isnotnull("publisher"), desc("na_total"), "publisher"]
    market_total = first("na_total").over(
        Window.partitionBy("release_year").orderBy("pos")
    )
    na_total = col("na_total").cast("double")
    ranked = top_n_per_group(
        with_subtotals, ["release_year"], order_by, count + 1
    ).select(
        "release_year",
        (col("pos") - 1).alias("pos"),
        *("publisher", "titles", "missing_titles"),
        na_total.alias("na_total"),
        try_divide(na_total, market_total.cast("double")).alias("na_share"),
    )
    return ranked.filter(col("pos") > 0)


def in_millions(name: str) -> Column:
    """Round an exact sum to two decimals (half away from zero) and cast to double for reporting."""
    return F.round(name, 2).cast("double").alias(name)
