"""Vectors counted in the cells that a tree with binned features can tell apart."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_cells(rows: DataFrame, vector: str, label: str, bins: int) -> DataFrame:
    """``vector``, ``label`` and the number ``rows`` of every cell and label, over all rows.

    Each feature is cut into ``bins`` by its quantiles. A cell's vector holds the quantile nearest to its
    members' values, so a tree that splits halfway between two quantiles parts the
    cells just as it parts the members.
    """
    values = rows.select(vector_to_array(vector).alias("x"), F.col(label).cast("double").alias("label"))
    dims = len(values.first().x)
    shares = [(i + 0.5) / bins for i in range(bins)]
    found = values.agg(*[F.percentile_approx(F.col("x")[i], shares, 10_000) for i in range(dims)]).first()
    quantiles = [np.unique(q) for q in found]
    shape = tuple(len(q) for q in quantiles)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(0).flatten().to_numpy().reshape(-1, dims)
            places = [np.searchsorted((q[1:] + q[:-1]) / 2, x[:, i]) for i, q in enumerate(quantiles)]
            keys = np.column_stack([np.ravel_multi_index(places, shape), batch.column(1).to_numpy()])
            cells, n = np.unique(keys, axis=0, return_counts=True)
            yield pa.record_batch({"cell": cells[:, 0].astype(np.int64), "label": cells[:, 1], "n": n.astype(np.int64)})

    cells = values.mapInArrow(count, "cell long, label double, n long").groupBy("cell", "label").agg(F.sum("n").alias("rows"))
    steps = [int(np.prod(shape[i + 1:])) for i in range(dims)]
    centre = F.array(*[F.array(*map(F.lit, q.tolist()))[(F.floor(F.col("cell") / step) % len(q)).cast("int")]
                       for q, step in zip(quantiles, steps)])
    return cells.select(array_to_vector(centre).alias(vector), F.col("label").alias(label), "rows")
