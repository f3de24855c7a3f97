"""Hourly power of every machine from the live message log, exact under late and repeated delivery.

Two things would make a running total wrong, and each has its own cure:

- **Redelivered messages.** A message that was delivered before has the same bytes. The
  stream keeps a digest of every message in its state store and lets only the first through,
  however many micro-batches or restarts lie between the two.
- **Late messages.** Nothing waits for an hour to be over. Each micro-batch stores counts,
  sums and peaks of its own messages per machine and hour, and readers add them up. A late
  message thus corrects its hour as soon as its batch is stored.

Counts, decimal sums and maxima don't depend on the order in which they are added up, so
neither do the hourly rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plantpulse.functions.columns import parse_instant, unix_seconds_floor
from plantpulse.schemas import PLANT_A, PLANT_B
from plantpulse.sources import messages as msg
from plantpulse.streaming.batch_tables import read_batches, write_batch

# Sums are exact up to this power (kW); beyond it lie only faulty values.
EXACT_BELOW = 1e15


def power_messages(log: DataFrame) -> DataFrame:
    """Machine, hour, power and digest of every decodable message that has a time and a machine."""
    docs = msg.extract_fields(msg.with_document(log).where(F.col("_reason").isNull()),
                              ["ts", "asset", "power_avg", "power_max"])
    ts = parse_instant(msg.json_string(F.col("_f_ts"), F.col("_k_ts")))
    average, peak = (msg.json_double(F.col(f"_f_{c}"), F.col(f"_k_{c}")) for c in ("power_avg", "power_max"))
    rows = docs.select(
        F.when(F.col("topic") == PLANT_A.topic, PLANT_A.name).when(F.col("topic") == PLANT_B.topic, PLANT_B.name)
        .alias("plant"),
        msg.json_int(F.col("_f_asset"), F.col("_k_asset")).alias("asset"),
        F.timestamp_seconds(F.floor(unix_seconds_floor(ts) / 3600) * 3600).alias("hour"),
        average.alias("power"), F.when(F.col("topic") == PLANT_A.topic, average).otherwise(peak).alias("peak"),
        F.sha2("value", 256).alias("digest"))
    return rows.where("plant IS NOT NULL AND asset IS NOT NULL AND hour IS NOT NULL")


def hourly_parts(messages: DataFrame) -> DataFrame:
    """Counts, sums and peaks per machine and hour, in a form that can be added up later."""
    exact = F.abs("power") < EXACT_BELOW
    return messages.groupBy("plant", "asset", "hour").agg(
        F.count(F.lit(1)).alias("readings"), F.count("power").alias("powers"),
        F.sum(F.when(exact, F.col("power")).try_cast("decimal(28,12)")).alias("power_sum"),
        F.sum(F.when(~exact, F.col("power"))).alias("huge_sum"), F.max("peak").alias("peak"))


def hourly_power(parts: DataFrame) -> DataFrame:
    """One row per machine and hour from the parts of all batches."""
    total = F.coalesce(F.sum("power_sum").cast("double"), F.lit(0.0)) + F.coalesce(F.sum("huge_sum"), F.lit(0.0))
    return parts.groupBy("plant", "asset", "hour").agg(
        F.sum("readings").alias("readings"),
        F.when(F.sum("powers") > 0, total / F.sum("powers")).alias("average_power"), F.max("peak").alias("peak_power"))


def start_hourly_power(log_stream: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True,
                       name: str = "hourly_power") -> list[StreamingQuery]:
    """Start the hourly stream and its quarantine of messages that can't be decoded.

    With the same checkpoint folder a new start resumes where the last one stopped. The state
    store holds about 100 bytes for every message ever counted, spread over the shuffle
    partitions of the first start; for long runs let RocksDB keep it
    (``plantpulse.session.RECOMMENDED_CONF``).
    """
    def store(first_seen: DataFrame, batch_id: int) -> None:
        write_batch(hourly_parts(first_seen), os.path.join(out_dir, "hourly_parts"), batch_id)

    def start(writer, kind: str) -> StreamingQuery:
        writer = writer.queryName(f"{name}_{kind}").option("checkpointLocation", os.path.join(checkpoint_dir, kind))
        return (writer.trigger(availableNow=True) if available_now
                else writer.trigger(processingTime="10 seconds")).start()

    once = power_messages(log_stream).dropDuplicates(["plant", "digest"])
    bad = msg.quarantine_messages(log_stream).writeStream.format("parquet") \
        .option("path", os.path.join(out_dir, "quarantine"))
    return [start(once.writeStream.foreachBatch(store), "parts"), start(bad, "quarantine")]


def read_hourly_power(spark: SparkSession, out_dir: str) -> DataFrame:
    """The hourly rows as of the last stored micro-batch."""
    return hourly_power(read_batches(spark, os.path.join(out_dir, "hourly_parts")))
