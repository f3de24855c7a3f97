"""Score, evaluate and archive the message log as it arrives.

The pipeline is one streaming query that hands each micro-batch of the log
(Kafka, or a folder of files with the Kafka columns) to ``foreachBatch``. Per plant it

  -> decodes the messages and adds features with the saved label index;
  -> takes lags over the batch and each asset's last readings, which are kept as a
     small table beside the checkpoint;
  -> archives the feature rows, their lags filled with the saved training means;
  -> scores the archived rows with the saved models (loaded once), in batches of at most
     100 messages of one topic partition, and writes each batch's quality.

Every output is partitioned by ``batch_id``: each micro-batch overwrites its
own ``batch_id=<n>`` folder, so a retried micro-batch replaces its own rows
instead of adding them twice; the checkpoint makes a restart resume after the
last committed batch. Micro-batches are bounded by ``maxOffsetsPerTrigger`` (Kafka) or
``maxFilesPerTrigger`` (files).

Readings of an asset are taken in (ts, offset, partition) order. A row older than
the asset's last reading of earlier batches is late: it gets the fill values, is
flagged ``is_late`` and never changes later rows' lags.
"""

from __future__ import annotations

import logging
import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from plantpulse.functions.columns import calendar_parts, log1p_column, unix_seconds_floor
from plantpulse.operators.labels import index_column
from plantpulse.operators.lags import apply_lag_fills, lag_name
from plantpulse.plans.models import PlantModels, score_all
from plantpulse.schemas import CALENDAR_COLUMNS, LAG_OFFSETS, MESSAGE_LOG, PLANT_A, PLANT_B, Plant
from plantpulse.session import drop_table, list_names
from plantpulse.sources import messages as msg
from plantpulse.sources.readings import split_quarantine
from plantpulse.streaming.batch_tables import merge_batches, read_batches, write_batch
from plantpulse.streaming.quality import model_quality, quality_parts, scoring_batch

log = logging.getLogger(__name__)

DEPTH = max(LAG_OFFSETS)
# Batches from one snapshot of all assets' last readings to the next.
SNAPSHOT_BATCHES = 20
# A deviation of more than this many root mean squared errors is an alert.
ALERT_ERRORS = 3.0


def read_message_folder(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming message log from Parquet files holding the Kafka source's columns."""
    reader = spark.readStream.schema(MESSAGE_LOG).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder).select(*MESSAGE_LOG.fieldNames())


def read_kafka(spark: SparkSession, bootstrap_servers: str, max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The live message log (needs Spark's Kafka connector on the classpath)."""
    opts = msg.kafka_source_options(bootstrap_servers, max_offsets_per_trigger=max_offsets_per_trigger)
    return spark.readStream.format("kafka").options(**opts).load().select(*MESSAGE_LOG.fieldNames())


def row_features(decoded: DataFrame, plant: Plant, labels: list[str]) -> DataFrame:
    """Stateless per-message features: saved status index (plant B), UTC calendar, unix time, log power."""
    parts = calendar_parts("ts")
    extra = [index_column(labels, "status").alias("status_index")] if plant.name == "B" else []
    return decoded.select("*", *extra, *[parts[c].alias(c) for c in CALENDAR_COLUMNS],
                          unix_seconds_floor("ts").alias("ts_unix"), log1p_column("power_avg").alias("log_power"))


def stream_message_features(decoded_b: DataFrame, labels: list[str]) -> DataFrame:
    """Plant B features in the column order scoring expects."""
    f = row_features(decoded_b, PLANT_B, labels)
    return f.select("partition", "offset", "asset", "ts", "status_index", *CALENDAR_COLUMNS, "ts_unix", "log_power")


def with_stream_lags(rows: DataFrame, tail: DataFrame | None, plant: Plant) -> tuple[DataFrame, DataFrame]:
    """A micro-batch's rows with lags and ``is_late``, and each asset's last readings after it.

    ``tail`` holds the last readings before the batch (none for the first one).
    ``rows`` must have ts and asset. Late rows have null lags and never enter the tail.
    """
    targets = [t for t, _ in plant.lag_targets]
    kept = ["asset", "ts", "_seq", *targets]
    series = rows.withColumn("_seq", F.struct("offset", "partition")).withColumn("_new", F.lit(True))
    if tail is not None:
        series = series.unionByName(tail.withColumn("_new", F.lit(False)), allowMissingColumns=True)
    # A trigger bounds the rows of a micro-batch, so an asset's rows fit one task. Both
    # windows partition by asset and share one shuffle.
    place = F.struct("ts", "_seq")
    last = F.max(F.when(~F.col("_new"), place)).over(Window.partitionBy("asset"))
    marked = series.withColumn("is_late", F.col("_new") & F.coalesce(place < last, F.lit(False)))
    in_order = Window.partitionBy("asset", "is_late").orderBy("ts", "_seq")
    lagged = marked.select(
        "*", *[F.when(~F.col("is_late"), F.lag(t, n).over(in_order)).alias(lag_name(t, n))
               for t in targets for n in LAG_OFFSETS],
        (~F.col("is_late") & F.lead("ts", DEPTH).over(in_order).isNull()).alias("_is_last"))
    return lagged.where("_new").drop("_seq", "_new", "_is_last"), lagged.where("_is_last").select(*kept)


ARCHIVE_B = ("partition", "offset", "ts", "asset", "alarm_time", "loading_time", "tooling_time", "maintenance_time",
             "support_time", "power_avg", "power_min", "power_max", "status_index", *CALENDAR_COLUMNS, "ts_unix",
             "log_power", *[lag_name(t, n) for t, _ in PLANT_B.lag_targets for n in LAG_OFFSETS], "is_late")
ARCHIVE_A = ("partition", "offset", "ts", "asset", "items", "status", "status_time", "power_avg", "cycle_time",
             "alarm", *CALENDAR_COLUMNS, "ts_unix", "log_power",
             *[lag_name(t, n) for t, _ in PLANT_A.lag_targets for n in LAG_OFFSETS], "is_late")

_SCORES = {
    "A": {"power_forecast_a": ("prediction", "power_prediction"), "next_state_a": ("prediction", "state_prediction"),
          "item_clusters_a": ("cluster", "cluster_prediction"), "product_count_a": ("prediction", "product_prediction")},
    "B": {"power_forecast_b": ("prediction", "power_prediction"), "next_state_b": ("prediction", "state_prediction"),
          "item_clusters_b": ("cluster", "cluster_prediction")},
}


@dataclass
class PipelineOutputs:
    out_dir: str
    query: StreamingQuery

    def table(self, name: str) -> str:
        return os.path.join(self.out_dir, name)


def _last_snapshot(batch_id: int) -> int:
    """The newest batch before this one that stored the last readings of all assets."""
    return (batch_id - 1) // SNAPSHOT_BATCHES * SNAPSHOT_BATCHES


def _last_readings(spark: SparkSession, folder: str, batch_id: int) -> DataFrame | None:
    """Every asset's last readings before a batch: those that its newest earlier batch left."""
    ids = [int(name.split("=")[1]) for name in list_names(spark, folder) if name.startswith("batch_id=")]
    earlier = [os.path.join(folder, f"batch_id={i}") for i in ids if _last_snapshot(batch_id) <= i < batch_id]
    if not earlier:
        return None
    rows = spark.read.option("basePath", folder).parquet(*earlier)
    newest = F.max("batch_id").over(Window.partitionBy("asset"))
    return rows.withColumn("_newest", newest).where("batch_id = _newest").drop("batch_id", "_newest")


def _archive_batch(batch: DataFrame, batch_id: int, fitted: PlantModels, out_dir: str, tails: str) -> DataFrame:
    """Archive one plant's feature rows of a micro-batch and return them as stored."""
    spark, plant = batch.sparkSession, fitted.plant
    features = row_features(msg.decode_messages(batch, plant), plant, fitted.fit.labels).persist()
    try:
        usable, bad = split_quarantine(features)
        write_batch(bad.select("partition", "offset", "ts", "asset"),
                    os.path.join(out_dir, "feature_quarantine", plant.topic), batch_id)
        folder = os.path.join(tails, plant.topic)
        before = _last_readings(spark, folder, batch_id)
        if before is not None and batch_id % SNAPSHOT_BATCHES:
            before = before.join(usable.select("asset").distinct(), "asset", "left_semi")
        rows, tail = with_stream_lags(usable, before, plant)
        archive = os.path.join(out_dir, "archive", plant.topic)
        rows = apply_lag_fills(rows, fitted.fit.fills).select(*(ARCHIVE_A if plant.name == "A" else ARCHIVE_B))
        write_batch(rows, archive, batch_id)
        write_batch(tail, folder, batch_id)
        return spark.read.schema(rows.schema).parquet(os.path.join(archive, f"batch_id={batch_id}"))
    finally:
        features.unpersist()


def _score_batch(rows: DataFrame, batch_id: int, fitted: PlantModels, out_dir: str) -> DataFrame:
    """Score archived rows once with all models of their plant, and write predictions, alerts and quality."""
    plant = fitted.plant
    product = F.col("product_prediction") if plant.name == "A" else F.lit(None).cast("double")
    scored = score_all(fitted, rows, _SCORES[plant.name])
    state = "status" if plant.name == "A" else "status_index"
    items = F.col("items") if plant.name == "A" else F.lit(None).cast("double")
    preds = scored.select(F.lit(plant.name).alias("plant"), "partition", scoring_batch(F.col("offset")).alias("batch"),
                          "offset", "asset", "ts",
                          "power_prediction", "state_prediction",
                          F.col("cluster_prediction").cast("int").alias("cluster"),
                          product.alias("product_prediction"), "log_power",
                          F.col(state).cast("double").alias("state"), items.alias("items"))
    path = os.path.join(out_dir, "predictions", plant.topic)
    write_batch(preds, path, batch_id)
    stored = rows.sparkSession.read.schema(preds.schema).parquet(os.path.join(path, f"batch_id={batch_id}"))
    write_batch(power_alerts(stored, fitted.power_rmse), os.path.join(out_dir, "power_alerts", plant.topic), batch_id)
    write_batch(quality_parts(stored, plant), os.path.join(out_dir, "quality_parts", plant.topic), batch_id)
    return stored


def power_alerts(predictions: DataFrame, rmse: float | None) -> DataFrame:
    """Messages whose log power is further from its forecast than ``ALERT_ERRORS`` usual errors.

    ``deviation`` is positive if the machine drew more than expected. Messages without
    power or forecast give no alert, nor does a plant whose usual error is unknown.
    """
    found = predictions.select("plant", "partition", "offset", "asset", "ts", "log_power", "power_prediction",
                               (F.col("log_power") - F.col("power_prediction")).alias("deviation"),
                               (F.lit(rmse).cast("double") * ALERT_ERRORS).alias("threshold"))
    return found.where(F.abs("deviation") > F.col("threshold"))


def scoring_batches(log: DataFrame, predictions: DataFrame) -> DataFrame:
    """Messages of every scoring batch (``topic, partition, batch``), and how many of them were scored.

    Messages that cannot be decoded, or lack a time or asset, are not scored.
    """
    keys = ["topic", "partition", "batch"]
    scored = predictions.groupBy(*keys).agg(F.count(F.lit(1)).alias("scored"))
    return (log.withColumn("batch", scoring_batch(F.col("offset"))).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("messages"), F.min("offset").alias("min_offset"),
                 F.max("offset").alias("max_offset"), F.min("timestamp").alias("first_broker_ts"),
                 F.max("timestamp").alias("last_broker_ts"))
            .join(scored, keys, "left").select(*keys, "messages", F.coalesce("scored", F.lit(0)).alias("scored"),
                                               "min_offset", "max_offset", "first_broker_ts", "last_broker_ts"))


def batch_writer(out_dir: str, fitted: dict[str, PlantModels], tails: str):
    """The ``foreachBatch`` function that archives, scores and measures a micro-batch.

    ``tails`` is the folder for the assets' last readings. A batch stores those of its own
    assets, and every ``SNAPSHOT_BATCHES`` batches those of all. Folders that no retried batch
    needs any more are deleted if this writer made them.
    """
    written: list[int] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()

        def run(plant: Plant) -> tuple[int, DataFrame]:
            rows = _archive_batch(batch, batch_id, fitted[plant.name], out_dir, tails)
            return rows.count(), _score_batch(rows, batch_id, fitted[plant.name], out_dir)

        try:
            with ThreadPoolExecutor(2) as pool:
                (n_a, scored_a), (n_b, scored_b) = pool.map(run, (PLANT_A, PLANT_B))
            scored = scored_a.withColumn("topic", F.lit(PLANT_A.topic)).unionByName(
                scored_b.withColumn("topic", F.lit(PLANT_B.topic)))
            write_batch(scoring_batches(batch, scored), os.path.join(out_dir, "batches"), batch_id)
            written.append(batch_id)
            while written[0] < _last_snapshot(batch_id):
                old = written.pop(0)
                for plant in (PLANT_A, PLANT_B):
                    drop_table(batch.sparkSession, os.path.join(tails, plant.topic, f"batch_id={old}"))
            log.info("message batch %s: %s feature rows of plant A, %s of plant B", batch_id, n_a, n_b)
        finally:
            batch.unpersist()
    return write


def start_message_pipeline(spark: SparkSession, log_stream: DataFrame, fitted: dict[str, PlantModels],
                           out_dir: str, checkpoint_dir: str, available_now: bool = True,
                           name: str = "messages") -> PipelineOutputs:
    """Start the scoring pipeline over a streaming message log."""
    write = batch_writer(out_dir, fitted, os.path.join(checkpoint_dir, "last_readings"))
    writer = log_stream.writeStream.queryName(f"{name}_pipeline").option(
        "checkpointLocation", os.path.join(checkpoint_dir, "pipeline")).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return PipelineOutputs(out_dir, writer.start())


def read_archive(spark: SparkSession, out_dir: str, plant: Plant) -> DataFrame:
    """All archived feature rows of a plant's messages, with their ``batch_id``."""
    return read_batches(spark, os.path.join(out_dir, "archive", plant.topic))


def compact_archives(spark: SparkSession, out_dir: str) -> DataFrame:
    """Merge the small files of both archives: ``plant, rows, files_before, files_after`` as readers see them."""
    def files(plant: Plant) -> int:
        return len(read_archive(spark, out_dir, plant).inputFiles())

    report = []
    for plant in (PLANT_A, PLANT_B):
        before = files(plant)
        merge_batches(spark, os.path.join(out_dir, "archive", plant.topic))
        report.append((plant.name, read_archive(spark, out_dir, plant).count(), before, files(plant)))
    return spark.createDataFrame(report, "plant string, rows bigint, files_before bigint, files_after bigint")


def _quality(spark: SparkSession, out_dir: str) -> DataFrame:
    a, b = (read_batches(spark, os.path.join(out_dir, "quality_parts", plant.topic)) for plant in (PLANT_A, PLANT_B))
    return a.unionByName(b)


def read_batch_quality(spark: SparkSession, out_dir: str) -> DataFrame:
    """Metrics of all models per scoring batch: ``plant, batch_id, partition, batch, model, metric, value, n``."""
    return model_quality(_quality(spark, out_dir), "plant", "batch_id", "partition", "batch")


def read_daily_quality(spark: SparkSession, out_dir: str, fitted: dict[str, PlantModels]) -> DataFrame:
    """Whether each forecasting model still predicts as well as in training, per UTC day of ``ts``.

    One row per model and day with the model's main metric (accuracy for states, else RMSE)
    over all messages of that day, its value in training, and whether it is worse now.
    """
    trained = [(model, metric, value) for plant in fitted.values() for (model, metric), value in plant.reported.items()
               if metric == ("accuracy" if model.startswith("next_state") else "rmse")]
    usual = spark.createDataFrame(trained, "model string, metric string, trained_value double")
    worse = F.when(F.col("metric") == "accuracy", F.expr("value < trained_value")).otherwise(F.expr("value > trained_value"))
    return (model_quality(_quality(spark, out_dir), "day").join(F.broadcast(usual), ["model", "metric"])
            .select("model", "day", "metric", "value", "n", "trained_value", F.coalesce(worse, F.lit(False)).alias("worse")))


def read_lag_features(spark: SparkSession, out_dir: str) -> DataFrame:
    """Filled lags of log power and state of all archived messages of both plants."""
    def lags(plant: Plant, state: str) -> DataFrame:
        rows = read_archive(spark, out_dir, plant)
        return rows.select(F.lit(plant.topic).alias("topic"), "partition", "offset", "asset", "ts",
                           *[F.col(lag_name("log_power", n)) for n in LAG_OFFSETS],
                           *[F.col(lag_name(state, n)).cast("double").alias(f"state_lag{n}") for n in LAG_OFFSETS],
                           "is_late")
    return lags(PLANT_A, "status").unionByName(lags(PLANT_B, "status_index"))


def start_message_side_streams(log_stream: DataFrame, labels_b: list[str], out_dir: str, checkpoint_dir: str,
                               available_now: bool = True, name: str = "messages") -> list[StreamingQuery]:
    """Append-only outputs: plant B's stateless features and the message quarantine."""
    def trig(w):
        return w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    feats = stream_message_features(msg.decode_messages(log_stream, PLANT_B), labels_b)
    q1 = trig(feats.writeStream.format("parquet").outputMode("append").queryName(f"{name}_features")
              .option("path", os.path.join(out_dir, "message_features"))
              .option("checkpointLocation", os.path.join(checkpoint_dir, "features"))).start()
    bad = msg.quarantine_messages(log_stream)
    q2 = trig(bad.writeStream.format("parquet").outputMode("append").queryName(f"{name}_quarantine")
              .option("path", os.path.join(out_dir, "message_quarantine"))
              .option("checkpointLocation", os.path.join(checkpoint_dir, "quarantine"))).start()
    return [q1, q2]


def export_archive_csv(spark: SparkSession, archive: str, target: str) -> DataFrame:
    """Write the archive as CSV with a header (replacing any earlier export) and read it back typed."""
    table = read_batches(spark, archive)
    cols = [c for c in table.columns if c != "batch_id"]
    fmt = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    table.select(*cols).write.mode("overwrite").option("header", "true").option("timestampFormat", fmt) \
        .option("nullValue", "").option("emptyValue", "\"\"").option("ignoreLeadingWhiteSpace", "false") \
        .option("ignoreTrailingWhiteSpace", "false").csv(target)
    schema = T.StructType([table.schema[c] for c in cols])
    return spark.read.schema(schema).option("header", "true").option("timestampFormat", fmt) \
        .option("nullValue", "").option("ignoreLeadingWhiteSpace", "false") \
        .option("ignoreTrailingWhiteSpace", "false").csv(target)
