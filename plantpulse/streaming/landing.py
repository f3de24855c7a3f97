"""Running power KPIs over plant B's CSV files as they land in a watched folder.

One stateful aggregation keeps, per asset (null asset included), the sum and
count of power_avg and the maximum power_max. Every global KPI is exact from
those partial states: the running total is the sum of the sums, the peak the
maximum of the maxima, and the distinct-asset estimate a sketch over the
non-null keys. So a single source scan and a single state store serve the
ranked per-asset table and its side outputs. Each trigger overwrites every
output with its complete current value, which makes a retried trigger
harmless. Per-row fluctuation and quarantined lines are appended once by file
sinks, whose commit log guarantees exactly-once output across restarts.
"""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plantpulse.operators import kpis
from plantpulse.sources.landing import classify_lines, read_landing_folder

log = logging.getLogger(__name__)

KPI_TABLES = ("power_by_asset", "max_power", "total_power", "unique_assets")
# Files that a trigger writes the ranked table to; each holds one stretch of the ranking.
RANKED_FILES = 4


@dataclass
class LandingOutputs:
    """Where the landing streams write, and the queries they run as."""

    out_dir: str
    queries: list[StreamingQuery]

    def table(self, name: str) -> str:
        return os.path.join(self.out_dir, name)

    def wait(self) -> None:
        for q in self.queries:
            q.awaitTermination()

    def stop(self) -> None:
        for q in self.queries:
            if q.isActive:
                q.stop()


def _kpi_writer(out_dir: str):
    def write(per_asset: DataFrame, batch_id: int) -> None:
        per_asset = per_asset.persist()
        try:
            avg = per_asset.where(F.col("asset").isNotNull()).select(
                "asset", (F.col("power_sum") / F.col("power_n")).alias("average_power"))
            # Merging the tasks of a global sort into one would hold the sort buffers of all of them at once.
            order = kpis.rank_order()
            ranked = avg.repartitionByRange(RANKED_FILES, *order).sortWithinPartitions(*order)
            ranked.write.mode("overwrite").parquet(os.path.join(out_dir, "power_by_asset"))
            per_asset.agg(F.max("power_peak").alias("max_power_usage")) \
                .write.mode("overwrite").parquet(os.path.join(out_dir, "max_power"))
            per_asset.agg(F.sum("power_sum").alias("total_power_consumption")) \
                .write.mode("overwrite").parquet(os.path.join(out_dir, "total_power"))
            kpis.approx_unique_assets(per_asset.select("asset")) \
                .write.mode("overwrite").parquet(os.path.join(out_dir, "unique_assets"))
            log.info("landing KPIs: trigger %s, %s asset groups", batch_id, per_asset.count())
        finally:
            per_asset.unpersist()
    return write


def start_landing_streams(spark: SparkSession, folder: str, out_dir: str, checkpoint_dir: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True,
                          name: str = "landing") -> LandingOutputs:
    """Start the KPI, fluctuation and quarantine streams over a landing folder.

    With ``available_now`` every query processes what has landed and stops;
    otherwise they keep watching the folder. Restarting with the same
    checkpoint folder resumes where the last run stopped.
    """
    lines = read_landing_folder(spark, folder, stream=True, max_files_per_trigger=max_files_per_trigger)
    classified = classify_lines(lines)
    rows = classified.where(F.col("_kind") == "row").select(
        "file_name", "line_no", *[F.col(f"_v_{c}").alias(c) for c in
                                  ("ts", "asset", "status", "power_avg", "power_min", "power_max")])

    def trig(w):
        return w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")

    per_asset = rows.groupBy("asset").agg(F.sum("power_avg").alias("power_sum"),
                                          F.count("power_avg").alias("power_n"),
                                          F.max("power_max").alias("power_peak"))
    kpi_q = trig(per_asset.writeStream.outputMode("complete").queryName(f"{name}_kpis")
                 .option("checkpointLocation", os.path.join(checkpoint_dir, "kpis"))
                 .foreachBatch(_kpi_writer(out_dir))).start()

    fluct = rows.select("file_name", "line_no", "ts", "asset", F.trim("status").alias("status"), "power_avg",
                        "power_max", "power_min",
                        (F.col("power_max") - F.col("power_min")).alias("power_fluctuation"))
    fluct_q = trig(fluct.writeStream.outputMode("append").format("parquet").queryName(f"{name}_fluctuation")
                   .option("path", os.path.join(out_dir, "fluctuation"))
                   .option("checkpointLocation", os.path.join(checkpoint_dir, "fluctuation"))).start()

    bad = classified.where(F.col("_kind") == "bad").select("file_name", "line_no", "line",
                                                           F.col("_reason").alias("reason"))
    bad_q = trig(bad.writeStream.outputMode("append").format("parquet").queryName(f"{name}_quarantine")
                 .option("path", os.path.join(out_dir, "quarantine"))
                 .option("checkpointLocation", os.path.join(checkpoint_dir, "quarantine"))).start()
    return LandingOutputs(out_dir, [kpi_q, fluct_q, bad_q])


def run_landing_streams(spark: SparkSession, folder: str, out_dir: str, checkpoint_dir: str,
                        max_files_per_trigger: int | None = None) -> LandingOutputs:
    """Process everything that has landed, then stop: a resumable catch-up run."""
    outputs = start_landing_streams(spark, folder, out_dir, checkpoint_dir, max_files_per_trigger, True)
    try:
        outputs.wait()
    finally:
        outputs.stop()
    return outputs


def read_kpi(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The latest complete value of a KPI output."""
    df = spark.read.parquet(os.path.join(out_dir, name))
    return kpis.rank_assets(df) if name == "power_by_asset" else df


def show_stream(df: DataFrame, name: str, output_mode: str = "append", sink: str = "console",
                checkpoint_dir: str | None = None, available_now: bool = False,
                num_rows: int = 2**31 - 1) -> StreamingQuery:
    """Show a streaming frame's output, values untruncated, under a query name.

    ``sink="memory"`` keeps the output queryable as a table named ``name``,
    which suits notebooks and tests; ``console`` prints at most
    ``num_rows`` rows of every trigger, by default all.
    """
    w = df.writeStream.queryName(name).outputMode(output_mode).format(sink)
    if sink == "console":
        w = w.option("truncate", "false").option("numRows", str(num_rows))
    if checkpoint_dir:
        w = w.option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()
