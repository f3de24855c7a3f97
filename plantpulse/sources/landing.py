"""Plant B's landed CSV drops: parse lines against a declared schema.

Each line is parsed with built-in string functions against the plant's
declared CSV schema. Parsing the line text (rather than letting a CSV reader
drop what it cannot read) keeps every line's file and line number, so a bad
line goes to quarantine verbatim and valid rows, skipped lines and quarantine
account for every line exactly once. The same parser serves the batch table of
lines and the streaming folder reader.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantpulse.functions.columns import compute_once
from plantpulse.schemas import LANDING_HEADER, TIME_COLUMNS
from plantpulse.session import stage_table

FIELDS = tuple(LANDING_HEADER.split(","))
INTEGER_FIELDS = ("asset", *TIME_COLUMNS)
DECIMAL_FIELDS = ("power_avg", "power_min", "power_max")

# Commas outside double quotes separate fields.
_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
_TS = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$"
_INTEGER = r"^[+-]?\d+$"
_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"

ROW_COLUMNS = ("file_name", "line_no", "ts", "asset", "status", *TIME_COLUMNS, *DECIMAL_FIELDS)


def _clean_fields(fields: Column) -> Column:
    """Trim every field, drop enclosing quotes, and turn empty fields into nulls."""
    return F.transform(fields, lambda x: F.nullif(F.regexp_replace(F.trim(x), r'^"(.*)"$', "$1"), F.lit("")))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``_kind`` ('row', 'skip' or 'bad'), ``_reason`` and the typed fields ``_v_<name>``.

    Each stage is a separate projection, so every field is cut, trimmed and
    cast once, and the generated code stays small.
    """
    text = F.regexp_replace("line", r"\r$", "")
    # Junk lines skip the split; lines without quotes split on every comma.
    fields = (F.when(F.col("_text").startswith("#"), F.array())
              .when(F.col("_text").contains('"'), F.split("_text", _SPLIT, -1))
              .otherwise(F.split("_text", ",", -1)))
    keep = [c for c in lines.columns]
    staged = lines.withColumn("_text", text).withColumn("_fields", _clean_fields(fields))
    staged = staged.select(*keep, "_text", F.size("_fields").alias("_nf"),
                           *[F.try_element_at("_fields", F.lit(i + 1)).alias(f"_r_{n}")
                             for i, n in enumerate(FIELDS)])

    raw = {n: F.col(f"_r_{n}") for n in FIELDS}
    ts = F.concat(F.regexp_replace(raw["ts"], "T", " "), F.lit("Z")).try_cast("timestamp")
    typed = {"ts": F.when(raw["ts"].rlike(_TS), ts), "status": raw["status"]}
    for name in INTEGER_FIELDS:
        typed[name] = F.when(raw[name].rlike(_INTEGER), raw[name].try_cast("int"))
    for name in DECIMAL_FIELDS:
        typed[name] = F.when(raw[name].rlike(_DECIMAL), raw[name].try_cast("double"))
    staged = staged.select(*keep, "_text", "_nf", *[raw[n] for n in FIELDS],
                           *[typed[n].alias(f"_v_{n}") for n in FIELDS])

    problems = [F.when(F.col("_text").startswith("#"), F.lit("comment or junk line")),
                F.when(F.col("_nf") != len(FIELDS),
                       F.concat(F.lit(f"expected {len(FIELDS)} fields, found "), F.col("_nf").cast("string")))]
    for name in ("ts", *INTEGER_FIELDS, *DECIMAL_FIELDS):
        kind = "timestamp" if name == "ts" else ("integer" if name in INTEGER_FIELDS else "decimal")
        problems.append(F.when(raw[name].isNotNull() & F.col(f"_v_{name}").isNull(),
                               F.lit(f"not a valid {kind} in {name}")))
    skip = (F.trim(F.col("_text")) == "") | (F.col("_text") == LANDING_HEADER)
    staged = staged.select(*keep, "_text", *[f"_v_{n}" for n in FIELDS],
                           F.when(~skip, F.coalesce(*problems)).alias("_reason"))
    kind = F.when(skip, "skip").when(F.col("_reason").isNotNull(), "bad").otherwise("row")
    return compute_once(staged.withColumn("_kind", kind))


def landing_rows(lines: DataFrame) -> DataFrame:
    """Typed readings of the valid lines."""
    return _rows(classify_lines(lines))


def landing_quarantine(lines: DataFrame) -> DataFrame:
    """Lines that are neither skipped nor valid, verbatim, with a reason."""
    return _quarantine(classify_lines(lines))


def split_landing(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both the typed readings and the quarantine; every line is parsed once and its result stored."""
    parsed = classify_lines(lines).where("_kind != 'skip'")
    stored = stage_table(parsed.withColumn("line", F.when(F.col("_kind") == "bad", F.col("line"))), "parsed-lines")
    return _rows(stored), _quarantine(stored)


def _rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("_kind") == "row").select(
        "file_name", "line_no", *[F.col(f"_v_{n}").alias(n) for n in ROW_COLUMNS[2:]])


def _quarantine(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("_kind") == "bad").select("file_name", "line_no", "line", F.col("_reason").alias("reason"))


def read_landing_folder(spark: SparkSession, folder: str, stream: bool = False,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of every CSV file under ``folder``: file_name (relative), line_no, line.

    As a stream, new files are picked up as they land. Each is read whole, since landing
    drops are small, and split at newlines. A batch read splits large files over several tasks.
    """
    reader = spark.readStream if stream else spark.read
    reader = reader.format("text").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
    rel = F.regexp_replace(F.col("_metadata.file_path"), r"^.*?" + _escape(folder.rstrip("/")) + "/", "")
    if not stream:
        return _numbered_lines(reader.option("lineSep", "\n").load(folder).select(
            rel.alias("file_name"), F.col("_metadata.file_block_start").alias("_block"), F.col("value").alias("line")))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.option("wholetext", "true").load(folder)
    # A file is cut before its lines become rows, which then don't carry its text along.
    cut = files.select(rel.alias("file_name"), F.split("value", "\n", -1).alias("_lines"))
    lines = (cut.select("file_name", "_lines", F.size("_lines").alias("_n"))
             .select("file_name", "_n", F.posexplode("_lines").alias("pos", "line")))
    # The newline ending the last line does not start another line.
    lines = lines.where(~((F.col("pos") == F.col("_n") - 1) & (F.col("line") == "")))
    return lines.select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def _numbered_lines(lines: DataFrame) -> DataFrame:
    """Number the lines of files that were read in blocks.

    The lines are stored once, in reading order. A block's first line follows all lines of the
    file's earlier blocks, which a table with one row per block tells.
    """
    stored = stage_table(lines.withColumn("_place", F.monotonically_increasing_id()), "landing-lines")
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (stored.groupBy("file_name", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_place").alias("_first"))
              .select("file_name", "_block", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift")))
    return stored.join(blocks, ["file_name", "_block"]).select(
        "file_name", (F.col("_place") + F.col("_shift") + 1).cast("int").alias("line_no"), "line")


def _escape(path: str) -> str:
    return re.escape(path.split(":", 1)[1] if path.startswith("file:") else path)
