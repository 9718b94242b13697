"""Publish league tables atomically per season.

Each run appends its tables to the season partitions as a new edition. Only then is the small
``editions`` table updated to point those seasons at it, so readers never see a partial write.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType

from tallyloom.football.results import match_results
from tallyloom.football.standings import league_tables, season_standings
from tallyloom.operators.joins import null_safe_join
from tallyloom.sources.folders import PartitionSpec
from tallyloom.sources.store import Store

_SCHEMA = """
    competition string, season string, pos int, team string, pld long, w long, d long, l long,
    gf long, ga long, gd string, pts long, edition string
"""


def publish_league_tables(
    events: DataFrame, output_dir: str, season: str | None = None
) -> DataFrame:
    """Publish one season, or every season in ``events``, and return all published tables.

    If ``season`` is given but has no events, it is unpublished. Other seasons' files are untouched.
    """
    spark = events.sparkSession
    edition = uuid.uuid4().hex
    season_filter = lit(True) if season is None else col("season").eqNullSafe(season)
    tables = league_tables(
        season_standings(match_results(events.filter(season_filter)))
    )
    _partition_folders().write(
        tables.withColumn("edition", lit(edition)), f"{output_dir}/league_tables"
    )

    written_df = _read_all_editions(spark, output_dir).filter(
        col("by_edition") == edition
    )
    current_df = written_df.select("season", "edition").distinct()
    edition_store = Store(spark, f"{output_dir}/editions")
    if edition_store.label():
        previous_df = (
            edition_store.read()
            if season is None
            else edition_store.read().filter(~season_filter)
        )
        current_df = current_df.union(
            null_safe_join(previous_df, current_df.select("season"), ["season"], "anti")
        )
    edition_store.write(current_df, label=edition)
    return read_published_league_tables(spark, output_dir)


def read_published_league_tables(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current tables of all seasons, pruning the partitions of other editions."""
    editions = Store(spark, f"{output_dir}/editions").read()
    current_df = _read_all_editions(spark, output_dir).filter(
        _partition_folders().touched_by(editions)
    )
    return current_df.drop("edition", "by_season", "by_edition")


def _read_all_editions(spark: SparkSession, output_dir: str) -> DataFrame:
    reader = _partition_folders().reader(spark, DataType.fromDDL(_SCHEMA))
    return reader.parquet(f"{output_dir}/league_tables")


def _partition_folders() -> PartitionSpec:
    return PartitionSpec("season", "edition")
