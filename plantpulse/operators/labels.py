"""State label index: most frequent label first, ties alphabetical.

Fitting counts labels with MLlib's ``StringIndexer`` (frequency descending,
alphabetical on ties) so the fitted index is saved with a model like any
other stage. Applying it uses only built-in functions, so it also runs on
streaming frames and gives null, not an error, for null or unseen labels.
"""

from __future__ import annotations

from pyspark.ml.feature import StringIndexer, StringIndexerModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.functions.columns import normalize_label

LABEL_COL = "_label"


def fit_label_index(df: DataFrame, col: str = "status") -> StringIndexerModel:
    """Fit the index on the normalized (trimmed, upper-cased) non-null labels."""
    labels = df.select(normalize_label(col).alias(LABEL_COL)).where(F.col(LABEL_COL).isNotNull())
    indexer = StringIndexer(inputCol=LABEL_COL, outputCol="_index",
                            stringOrderType="frequencyDesc", handleInvalid="keep")
    return indexer.fit(labels)


def index_column(labels: list[str], col: Column | str) -> Column:
    """0-based code of the normalized label in ``labels``; null if null or unseen."""
    c = F.col(col) if isinstance(col, str) else col
    if not labels:
        return F.lit(None).cast("double")
    pos = F.array_position(F.array(*[F.lit(x) for x in labels]), normalize_label(c))
    return F.when(pos > 0, (pos - 1).cast("double"))


def label_counts(df: DataFrame, col: str = "status", id_col: str = "reading_id") -> DataFrame:
    """Normalized label, its readings, and its index, computed in one aggregation.

    The per-label table is tiny (one row per label), so ranking it needs no
    partitioning.
    """
    counts = (df.select(id_col, normalize_label(col).alias("status"))
              .where(F.col("status").isNotNull())
              .groupBy("status").agg(F.count(id_col).alias("readings")))
    rank = Window.orderBy(F.col("readings").desc(), F.col("status").asc())
    return counts.withColumn("status_index", (F.row_number().over(rank) - 1).cast("double"))
