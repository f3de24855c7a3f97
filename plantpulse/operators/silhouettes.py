"""Silhouettes of several clusterings of the same vectors, taken together."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame


def mean_silhouettes(vectors: DataFrame, column: str, clusterings: Sequence[np.ndarray]) -> list[float | None]:
    """Mean silhouette with squared Euclidean distance of each clustering (a one-row cluster scores 0).

    A clustering is given by its centres; a vector belongs to the nearest. One pass sums up the
    clusters, from which a vector's mean distance to a cluster's members follows, and another
    takes the silhouettes, both for all clusterings. Null with fewer than 2 clusters in use.
    """
    rows = vectors.select(vector_to_array(column).alias("x"))
    dims = clusterings[0].shape[1]

    def total(measure: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
        """Sum of what ``measure`` gives for blocks of vectors and their squared lengths."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            blocks = (batch.column(0).flatten().to_numpy().reshape(-1, dims) for batch in batches)
            yield pa.record_batch({"total": [sum((measure(x, (x * x).sum(axis=1)) for x in blocks), np.zeros(1))]})

        # One short row per task.
        return sum((np.array(r.total) for r in rows.mapInArrow(run, "total array<double>").collect()), np.zeros(1))

    def nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
        return np.argmin((centres * centres).sum(axis=1) - 2 * x @ centres.T, axis=1)

    def sums(x: np.ndarray, squares: np.ndarray) -> np.ndarray:
        block = np.column_stack([np.ones(len(x)), squares, x])
        members = [nearest(x, centres) == np.arange(len(centres))[:, None] for centres in clusterings]
        return (np.concatenate(members).astype(float) @ block).ravel()

    ends = np.cumsum([len(centres) for centres in clusterings])
    clusters = np.broadcast_to(total(sums), ends[-1] * (dims + 2)).reshape(-1, dims + 2)
    sizes = clusters[:, 0]
    means = clusters[:, 1:] / np.maximum(sizes, 1)[:, None]
    means[sizes == 0, 0] = np.inf
    parts = [(centres, sizes[end - len(centres):end], means[end - len(centres):end])
             for centres, end in zip(clusterings, ends)]

    def scores(x: np.ndarray, squares: np.ndarray) -> np.ndarray:
        found = []
        for centres, size, mean in parts:
            own = np.arange(len(x)), nearest(x, centres)
            distances = squares[:, None] + mean[:, 0] - 2 * x @ mean[:, 1:].T
            others = size[own[1]] - 1
            within = distances[own] * (others + 1) / np.maximum(others, 1)
            distances[own] = np.inf
            beyond = distances.min(axis=1)
            larger = np.maximum(within, beyond)
            known = (others > 0) & (larger > 0) & np.isfinite(beyond)
            found.append(((beyond - within)[known] / larger[known]).sum())
        return np.array(found)

    values = np.broadcast_to(total(scores), len(parts))
    return [float(value / size.sum()) if (size > 0).sum() > 1 else None for value, (_, size, _) in zip(values, parts)]
