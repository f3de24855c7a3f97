"""Batch jobs over plant B's landed CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantpulse.schemas import LANDING_LINES
from plantpulse.session import stage_table, table_path
from plantpulse.sources.landing import landing_quarantine, split_landing


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(LANDING_LINES).parquet(table_path(data_dir, "plant_b_landing"))


def landing_csv_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings of every valid landed line; invalid lines are written to a quarantine table."""
    rows, quarantine = split_landing(landing_lines(spark, data_dir))
    stage_table(quarantine, "landing_quarantine", keep=True)
    return rows


def landing_csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines that fail parsing, verbatim, with file, line number and reason."""
    return stage_table(landing_quarantine(landing_lines(spark, data_dir)), "landing_quarantine", keep=True)
