"""Plant exports: read with a fixed schema and clean on the way in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.functions.columns import nan_to_null
from plantpulse.schemas import Plant


def read_export(spark: SparkSession, path: str, plant: Plant) -> DataFrame:
    """Read a plant export as delivered, with the plant's declared schema.

    The schema is fixed rather than inferred, so a drifting file fails loudly
    instead of changing column types under the models.
    """
    return spark.read.schema(plant.readings).parquet(path)


def clean_readings(raw: DataFrame, plant: Plant) -> DataFrame:
    """One row per reading_id, with NaN faults turned into nulls.

    Rows that repeat a reading_id are copies of one reading, so keeping one of
    them is exact. The de-duplication shuffles on reading_id, which spreads
    evenly whatever the asset skew.
    """
    cols = [nan_to_null(c).alias(c) if c in plant.double_columns else F.col(c) for c in raw.columns]
    return raw.select(*cols).dropDuplicates(["reading_id"])


def load_readings(spark: SparkSession, path: str, plant: Plant) -> DataFrame:
    """Read and clean a plant export."""
    return clean_readings(read_export(spark, path, plant), plant)


def split_quarantine(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Readings usable as a time series, and those without ts or asset."""
    usable = F.col("ts").isNotNull() & F.col("asset").isNotNull()
    return readings.where(usable), readings.where(~usable)


# Reading-time format of CSV exports: ISO-8601 with microseconds and offset.
CSV_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_csv_export(spark: SparkSession, path: str, plant: Plant, timestamp_format: str | None = None) -> DataFrame:
    """Read a plant export delivered as CSV files with a header, against the plant's fixed schema.

    Columns are matched to the schema by the header's names, so a file whose
    columns come in another order still loads correctly. Values that do not
    fit their column's type become null instead of failing the job.
    """
    reader = (spark.read.option("header", "true").option("enforceSchema", "false")
              .option("mode", "PERMISSIVE").option("ignoreLeadingWhiteSpace", "false")
              .option("ignoreTrailingWhiteSpace", "false").schema(plant.readings))
    if timestamp_format:
        reader = reader.option("timestampFormat", timestamp_format)
    return reader.csv(path)


def write_csv_export(readings: DataFrame, path: str) -> None:
    """Write readings as CSV files with a header (replacing any earlier export), keeping microseconds."""
    (readings.write.mode("overwrite").option("header", "true").option("timestampFormat", CSV_TS_FORMAT)
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))
