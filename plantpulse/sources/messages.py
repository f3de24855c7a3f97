"""The message log both plants publish to: decode, quarantine, publish.

Messages carry one JSON reading each. Decoding parses every value once into a
VARIANT (``try_parse_json``) and reads fields by name from it, so reordered
keys, extra fields and missing fields need no special handling, and the JSON
type of every field is still known: a quoted number can be told apart from a
number. Values that are not UTF-8, not JSON or not a JSON object go to a
quarantine table instead of failing the job. Everything is a built-in
expression, so the same code decodes a batch table or a Kafka stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantpulse.functions.columns import compute_once, nan_to_null, parse_instant
from plantpulse.schemas import PLANT_A, PLANT_B, Plant
from plantpulse.session import stage_table

_NUMERIC_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")
_INT_MAX = 2 ** 31 - 1
_TEXT_END = "end of message text"

# Format of reading times in published messages: ISO-8601 with microseconds and offset.
PUBLISH_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _text() -> Column:
    return F.col("value").cast("string")


def with_document(log: DataFrame) -> DataFrame:
    """Add ``_doc`` (the parsed JSON object, or null) and ``_reason`` (why not).

    Each step is its own column so that the value is parsed exactly once. The text
    is parsed as the first of two array elements, the second being a marker: alone,
    the parser would ignore whatever follows the first JSON value. Of a repeated key
    the last value counts.
    """
    log.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = _text()
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_TEXT_END}"]')))
    staged = (log.withColumn("_utf8", F.is_valid_utf8(text))
              .withColumn("_array", F.when(F.col("_utf8"), wrapped))
              .withColumn("_parsed", F.when(F.try_variant_get("_array", "$[1]", "string") == _TEXT_END,
                                            F.try_variant_get("_array", "$[0]", "variant"))))
    reason = (F.when(F.col("value").isNull() | (F.length("value") == 0), F.lit("empty value"))
              .when(~F.col("_utf8"), F.lit("invalid UTF-8"))
              .when(F.col("_parsed").isNull(), F.lit("invalid JSON"))
              .when(~text.rlike(r"^\s*\{"), F.lit("JSON value is not an object")))
    return compute_once(staged.withColumn("_reason", reason)
                        .withColumn("_doc", F.when(F.col("_reason").isNull(), F.col("_parsed")))
                        .drop("_utf8", "_array", "_parsed"))


def _is_number(kind: Column) -> Column:
    return kind.isin(*_NUMERIC_TYPES) | kind.startswith("DECIMAL")


def json_double(value: Column, kind: Column) -> Column:
    """A field value (VARIANT) as double when it is a JSON number; null otherwise."""
    return F.when(_is_number(kind), F.try_variant_get(value, "$", "double"))


def json_int(value: Column, kind: Column) -> Column:
    """A field value as int when it is a JSON number with an integral value in range."""
    d = json_double(value, kind)
    return F.when((d == F.floor(d)) & (F.abs(d) <= _INT_MAX), d.cast("int"))


def json_string(value: Column, kind: Column) -> Column:
    """A field value as text when it is a JSON string; null otherwise."""
    return F.when(kind == "STRING", F.try_variant_get(value, "$", "string"))


def extract_fields(docs: DataFrame, names: list[str]) -> DataFrame:
    """Add ``_f_<name>`` (the field as VARIANT) and ``_k_<name>`` (its JSON type)."""
    with_values = docs.select("*", *[F.variant_get("_doc", f"$.{n}", "variant").alias(f"_f_{n}") for n in names])
    return with_values.select("*", *[F.schema_of_variant(f"_f_{n}").alias(f"_k_{n}") for n in names])


def _typed_field(field: T.StructField) -> Column:
    value, kind = F.col(f"_f_{field.name}"), F.col(f"_k_{field.name}")
    if field.name == "ts":
        return parse_instant(json_string(value, kind))
    if isinstance(field.dataType, T.DoubleType):
        return json_double(value, kind)
    if isinstance(field.dataType, T.IntegerType):
        return json_int(value, kind)
    return json_string(value, kind)


def decode_messages(log: DataFrame, plant: Plant) -> DataFrame:
    """Typed readings from the plant's topic; one row per decodable message.

    Redelivered copies stay separate rows; nothing is sorted or removed.
    """
    docs = with_document(log.where(F.col("topic") == plant.topic)).where(F.col("_reason").isNull())
    return _typed(docs, plant).drop("topic")


def quarantine_messages(log: DataFrame) -> DataFrame:
    """Messages whose value is not a UTF-8 JSON object, kept unchanged with a reason."""
    return (with_document(log).where(F.col("_reason").isNotNull())
            .select("topic", "partition", "offset", F.col("timestamp").alias("broker_ts"),
                    F.col("value").alias("raw_value"), F.col("_reason").alias("reason")))


def split_messages(log: DataFrame, plant: Plant) -> tuple[DataFrame, DataFrame]:
    """Both a plant's typed readings and its quarantine; every message is parsed once and its result stored."""
    docs = with_document(log.where(F.col("topic") == plant.topic))
    stored = stage_table(_typed(docs, plant, F.when(F.col("_reason").isNotNull(), F.col("value")).alias("raw_value"),
                                F.col("_reason").alias("reason")), "decoded")
    return (stored.where("reason IS NULL").drop("topic", "raw_value", "reason"),
            stored.where("reason IS NOT NULL").select("topic", "partition", "offset", "broker_ts", "raw_value", "reason"))


def _typed(docs: DataFrame, plant: Plant, *more: Column) -> DataFrame:
    fields = extract_fields(docs, [f.name for f in plant.message_fields])
    return fields.select("topic", "partition", "offset", F.col("timestamp").alias("broker_ts"),
                         *[_typed_field(f).alias(f.name) for f in plant.message_fields], *more)


def message_timestamps(log: DataFrame) -> DataFrame:
    """Reading-time text of every decodable message with a string ts, and its instant."""
    docs = extract_fields(with_document(log).where(F.col("_reason").isNull()), ["ts"])
    text = json_string(F.col("_f_ts"), F.col("_k_ts"))
    return (docs.select("topic", "partition", "offset", text.alias("ts_text"))
            .where(F.col("ts_text").isNotNull())
            .select("*", parse_instant("ts_text").alias("ts")))


UNION_COLUMNS = ("plant", "partition", "offset", "broker_ts", "ts", "asset", "status", "items", "status_time",
                 "cycle_time", "alarm", "alarm_time", "loading_time", "tooling_time", "maintenance_time",
                 "support_time", "power_avg", "power_min", "power_max")


def union_plants(a: DataFrame, b: DataFrame) -> DataFrame:
    """Stack both plants' decoded readings by name; missing columns become null.

    Plant A's integer state code becomes text so that both ``status`` columns
    share a type.
    """
    a = a.withColumn("status", F.col("status").cast("string")).select(F.lit("A").alias("plant"), "*")
    b = b.select(F.lit("B").alias("plant"), "*")
    return a.unionByName(b, allowMissingColumns=True).select(*UNION_COLUMNS)


def encode_messages(readings: DataFrame, plant: Plant, partitions: int | None = None) -> DataFrame:
    """One JSON message per reading, keyed by asset, for the plant's topic.

    Every asset's messages land in one partition, sorted by (ts, reading_id),
    so a producer writing each partition in order keeps each asset's messages
    in time order. Readings without an asset need no order and are spread evenly.
    NaN and null are written as JSON null.
    """
    fields = []
    for f in plant.message_fields:
        if f.name == "ts":
            fields.append(F.date_format("ts", PUBLISH_TS_FORMAT).alias("ts"))
        elif isinstance(f.dataType, T.DoubleType):
            fields.append(nan_to_null(f.name).alias(f.name))
        else:
            fields.append(F.col(f.name))
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).cast("binary")
    series = F.coalesce(F.col("asset").cast("bigint"), F.xxhash64("reading_id"))
    by_asset = readings.repartition(partitions, series) if partitions else readings.repartition(series)
    return (by_asset.sortWithinPartitions("asset", "ts", "reading_id")
            .select(F.col("asset").cast("string").cast("binary").alias("key"),
                    value.alias("value"),
                    F.lit(plant.topic).alias("topic")))


def kafka_source_options(bootstrap_servers: str, topics: list[str] | None = None,
                         max_offsets_per_trigger: int | None = None) -> dict[str, str]:
    """Options for ``spark.readStream.format("kafka")`` reading both plant topics from the start."""
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics or [PLANT_A.topic, PLANT_B.topic]),
        "startingOffsets": "earliest",
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str) -> None:
    """Write encoded messages to their topics (needs Spark's Kafka connector)."""
    (messages.write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .save())

