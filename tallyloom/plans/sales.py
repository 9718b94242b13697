"""Video game sales queries. Sales figures are in millions of copies.

``header`` is the header line shared by all files and may use any separator. The report queries
also accept just the separator, in which case each file is parsed using its own header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    inline,
    isnotnull,
    isnull,
    month,
    year,
)

from tallyloom.jobs.exports import merge_sales_files
from tallyloom.jobs.loads import load_sales
from tallyloom.operators.ranking import rank_in_group, top_n_per_group
from tallyloom.plans.defaults import SALES_YEARS
from tallyloom.sales import publishers
from tallyloom.sales.parsing import (
    SALES_DECIMAL_TYPE,
    SALES_FIELDS,
    HEADER,
    SEPARATOR,
    classify_line,
    parse_sales,
    parse_sales_files,
)
from tallyloom.sales.publishers import (
    in_millions,
    get_top_publisher,
    filter_by_release_year,
)
from tallyloom.sources.lines import (
    SALES_DATASET,
    read_file_lines,
    read_lines,
    read_text_files,
    resolve_text_folder,
)
from tallyloom.sources.scratch import new_scratch_path

YearRange = tuple[int, int]


def sales_csv_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    header: str = HEADER,
) -> DataFrame:
    """Load the sales files into a typed table and quarantine malformed lines."""
    output_dir = output_dir or new_scratch_path(spark, "sales")
    return load_sales(_read_sales_lines(spark, data_dir), output_dir, header)


def sales_files_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    separator: str = SEPARATOR,
) -> DataFrame:
    """Merge the sales files into one typed table using per-file headers; return totals per file."""
    output_dir = output_dir or new_scratch_path(spark, "sales")
    return merge_sales_files(
        read_file_lines(spark, data_dir, SALES_DATASET), output_dir, separator
    )


def sales_line_counts(
    spark: SparkSession, data_dir: str, header: str = HEADER
) -> DataFrame:
    """Count the lines in the sales files by kind: release, header, empty or malformed."""
    by_kind = _read_sales_lines(spark, data_dir).groupBy(
        classify_line(header).alias("kind")
    )
    return by_kind.agg(F.count("*").alias("lines"))


def sales_publisher_report(
    spark: SparkSession,
    data_dir: str,
    years: YearRange = SALES_YEARS,
    header: str = HEADER,
) -> DataFrame:
    """Report a period's top North American publisher with its null sales count and yearly sales."""
    sales = filter_by_release_year(
        _load_releases(spark, data_dir, header, as_files=True), *years
    )
    return get_top_publisher(sales).select("*", inline("years")).drop("years")


def sales_top_publisher(
    spark: SparkSession,
    data_dir: str,
    years: YearRange = SALES_YEARS,
    header: str = HEADER,
) -> DataFrame:
    """Return the publisher with the highest North American sales for releases within ``years``."""
    return _load_top_publisher(spark, data_dir, years, header).select(
        "publisher", "total_na_sales"
    )


def sales_missing_count(
    spark: SparkSession,
    data_dir: str,
    years: YearRange = SALES_YEARS,
    header: str = HEADER,
) -> DataFrame:
    """Count the top publisher's releases with null North American sales."""
    return _load_top_publisher(spark, data_dir, years, header).select(
        "publisher", "missing_titles"
    )


def sales_by_year(
    spark: SparkSession,
    data_dir: str,
    years: YearRange = SALES_YEARS,
    header: str = HEADER,
) -> DataFrame:
    """Return the top publisher's North American and global sales by release year."""
    return _load_top_publisher(spark, data_dir, years, header).select(inline("years"))


def period_releases(
    spark: SparkSession,
    data_dir: str,
    years: YearRange = SALES_YEARS,
    header: str = HEADER,
) -> DataFrame:
    """Return the releases within the inclusive ``years`` range."""
    return filter_by_release_year(
        _load_releases(spark, data_dir, header, "double"), *years
    )


def leading_publisher_releases(
    spark: SparkSession,
    data_dir: str,
    years: YearRange = SALES_YEARS,
    header: str = HEADER,
) -> DataFrame:
    """Return the top publisher's releases within ``years``."""
    top_publisher = broadcast(
        _load_top_publisher(spark, data_dir, years, header).select("publisher")
    )
    releases = period_releases(spark, data_dir, years, header)
    return releases.join(top_publisher, "publisher", "semi").select(releases.columns)


def releases_without_figures(
    spark: SparkSession, data_dir: str, header: str = HEADER
) -> DataFrame:
    """Return the releases with non-null global sales but null North American sales."""
    releases = _load_releases(spark, data_dir, header, "double")
    return releases.filter(isnull("na_sales") & isnotnull("total_sales"))


def publisher_year_ranking(
    spark: SparkSession, data_dir: str, count: int = 5, header: str = HEADER
) -> DataFrame:
    """Return the top publishers by North American sales per release year, with market share."""
    return publishers.publisher_year_ranking(
        _load_releases(spark, data_dir, header), count
    )


def publishers_by_releases(
    spark: SparkSession, data_dir: str, header: str = HEADER
) -> DataFrame:
    """Rank all publishers by descending release count."""
    valid_releases = _load_releases(spark, data_dir, header).filter(
        isnotnull("publisher")
    )
    release_counts = valid_releases.groupBy("publisher").agg(
        F.count("*").alias("releases")
    )
    ranked = rank_in_group(release_counts, [], [col("releases")], "publisher")
    return ranked.select("pos", "publisher", "releases")


def genre_sales(spark: SparkSession, data_dir: str, header: str = HEADER) -> DataFrame:
    """Sum sales by genre and region; a total is null if all of its inputs are null."""
    sum_exprs = (F.sum(name).cast("double").alias(name) for name in SALES_FIELDS)
    return _load_releases(spark, data_dir, header).groupBy("genre").agg(*sum_exprs)


def genre_bestsellers(
    spark: SparkSession, data_dir: str, count: int = 3, header: str = HEADER
) -> DataFrame:
    """Return the best-selling titles per genre, with sales summed across platforms."""
    valid_releases = _load_releases(spark, data_dir, header).dropna(
        subset=["title", "total_sales"]
    )
    title_sales = valid_releases.groupBy("genre", "title").agg(
        F.sum("total_sales").alias("total_sales")
    )
    top_titles = top_n_per_group(
        title_sales, ["genre"], [desc("total_sales"), "title"], count
    )
    return top_titles.select("genre", "pos", "title", in_millions("total_sales"))


def market_by_year(
    spark: SparkSession, data_dir: str, header: str = HEADER
) -> DataFrame:
    """Sum sales across all publishers by release year and region, rounded to two decimals."""
    by_year = _load_releases(spark, data_dir, header).groupBy(
        year("release_date").alias("release_year")
    )
    totals = by_year.agg(*(F.sum(name).alias(name) for name in SALES_FIELDS))
    return totals.select("release_year", *map(in_millions, SALES_FIELDS))


def releases_per_month(
    spark: SparkSession, data_dir: str, header: str = HEADER
) -> DataFrame:
    """Count releases per year and month; undated releases are grouped under null keys."""
    by_month = _load_releases(spark, data_dir, header).groupBy(
        year("release_date").alias("release_year"),
        month("release_date").alias("release_month"),
    )
    return by_month.agg(F.count("*").alias("releases"))


def _read_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_text_files(spark, resolve_text_folder(spark, data_dir, SALES_DATASET))


def _load_releases(
    spark: SparkSession,
    data_dir: str,
    header: str,
    figure_type: str = SALES_DECIMAL_TYPE,
    as_files: bool = False,
) -> DataFrame:
    if len(header) == 1:
        return parse_sales_files(
            read_file_lines(spark, data_dir, SALES_DATASET), figure_type, header
        )
    lines = (
        _read_sales_lines(spark, data_dir)
        if as_files
        else read_lines(spark, data_dir, SALES_DATASET)
    )
    return parse_sales(lines, figure_type, header)


def _load_top_publisher(
    spark: SparkSession, data_dir: str, years: YearRange, header: str
) -> DataFrame:
    return get_top_publisher(
        filter_by_release_year(_load_releases(spark, data_dir, header), *years)
    )
