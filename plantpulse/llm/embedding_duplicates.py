"""Near-duplicate embeddings: spherical k-means cells and blocked cosine products."""

from __future__ import annotations

import io
import math

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpulse.llm.components import connected_components
from plantpulse.session import stage_table

MIN_COSINE = 0.95
# Distance of two unit vectors at that cosine.
LINK_CHORD = math.sqrt(2 - 2 * MIN_COSINE)
# Cells in which a vector looks for links.
VISITS = 4
# The cells are fitted on about this many vectors per cell; all vectors are compared.
FIT_PER_CELL = 64
# Vectors per cell on average, and in a block at most.
CELL_ROWS = 4096
BLOCK_ROWS = 8192
LINKS = "id long, links long, lowest long"


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Rows of length 1. Each is first scaled by a power of two, so that no square overflows or vanishes."""
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _fit_cells(vectors: DataFrame) -> np.ndarray:
    """Unit centres of the cells, at most half as many as the square root of the vector count."""
    count = vectors.count()
    cells = max(1, min(math.isqrt(count) // 2, count // CELL_ROWS))
    if cells == 1:
        return np.zeros((1, 1))
    share = min(1.0, FIT_PER_CELL * cells / count)
    picked = vectors.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < math.ceil(share * 1_000_000))
    largest = F.array_max(F.transform("vector", F.abs))
    features = array_to_vector(F.transform("vector", lambda x: x / largest)).alias("features")
    model = KMeans(k=cells, maxIter=8, seed=17, initMode="random", distanceMeasure="cosine",
                   featuresCol="features").fit(picked.select(features))
    centres = np.array(model.clusterCenters())
    return centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)


def _visited_cells(centres: np.ndarray, most: int):
    """Adds to each vector its own cell and the cells in which it looks for links, its own included.

    A vector can only have links in cells that are hardly further than its own: along the line
    between two centres, the ends of a link lie no further apart than the link is long. Of
    those cells it visits the ``most`` nearest.
    """
    between = np.linalg.norm(centres[:, None] - centres, axis=2) if len(centres) > 1 else np.zeros((1, 1))

    def visit(batches):
        for whole in batches:
            for at in range(0, len(whole), 2048):
                frame = whole.iloc[at:at + 2048]
                if len(centres) == 1:
                    yield frame.assign(home=0, cells=[[0]] * len(frame))
                    continue
                score = _unit(np.vstack(frame["vector"].to_numpy())) @ centres.T
                home = score.argmax(axis=1)
                behind = score.max(axis=1, keepdims=True) - score
                order = np.argsort(behind, axis=1, kind="stable")[:, :most]
                near = np.take_along_axis(behind <= LINK_CHORD * between[home] + 1e-9, order, axis=1)
                yield frame.assign(home=home, cells=[row[keep].tolist() for row, keep in zip(order, near)])

    return visit


def _pack_blocks(parts: np.ndarray):
    """Turns a block into one row that names the blocks of its cell which it must be compared with.

    ``parts`` holds per cell the numbers of blocks of its own vectors and of its guests'. Own
    blocks are compared with all, guests' only with own ones.
    """
    def pack(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        cell, guest, part = key
        own, guests = parts[cell]
        exact = np.vstack(frame["vector"].to_numpy())
        with np.errstate(over="ignore"):
            short = exact.astype(np.float32)
        matrix = io.BytesIO()
        np.save(matrix, short if np.array_equal(short, exact) else exact)
        return pd.DataFrame({"cell": [cell], "block": [part + own * guest], "others": [np.arange(own if guest else own + guests)],
                             "ids": [frame["id"].to_numpy()], "copies": [frame["copies"].to_numpy()],
                             "homes": [frame["home"].to_numpy()], "visits": [pd.DataFrame(frame["cells"].to_list()).fillna(-1).to_numpy(dtype=int).ravel()],
                             "matrix": [matrix.getvalue()]})

    return pack


def _lowest_reachable(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """Smallest node number reachable from each node over the given pairs."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def _compare_blocks(frame: pd.DataFrame) -> pd.DataFrame:
    """Links within one block, or between the two blocks of a pair.

    Returns a row per linked vector: how many vectors it links with here, and the
    smallest vector that it reaches. Pairs themselves never leave the task. A pair of which
    each vector visits the other's cell counts in the cell with the lower number.
    """
    if len(frame) == 1 and frame["first"].iloc[0] != frame["second"].iloc[0]:
        return pd.DataFrame({"id": [], "links": [], "lowest": []})  # the other block has no vectors
    frame = frame.sort_values("block")
    sides = [np.load(io.BytesIO(matrix)).astype(float) for matrix in frame["matrix"]]
    x, y = _unit(sides[0]), _unit(sides[-1])
    ids, copies = np.concatenate(frame["ids"].to_list()), np.concatenate(frame["copies"].to_list())
    visits, homes = frame["visits"].iloc[0].reshape(len(x), -1), frame["homes"].iloc[-1]
    guests = homes < frame["cell"].iloc[0]
    left, right = [], []
    for at in range(0, len(x), 512):
        i, j = np.nonzero(x[at:at + 512] @ y.T >= MIN_COSINE)
        if guests.any():
            elsewhere = guests[j] & (visits[i + at] == homes[j][:, None]).any(axis=1)
            i, j = i[~elsewhere], j[~elsewhere]
        i, j = i + at, j + len(ids) - len(y)
        left.append(i[i < j])
        right.append(j[i < j])
    left, right = np.concatenate(left), np.concatenate(right)
    order = np.argsort(ids, kind="stable")
    rank = np.argsort(order)
    i, j = rank[left], rank[right]
    ids, copies = ids[order], copies[order]
    links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
    linked = links > 0
    return pd.DataFrame({"id": ids[linked], "links": links[linked].astype(np.int64),
                         "lowest": ids[_lowest_reachable(i, j, len(ids))][linked]})


def _linked_vectors(entries: DataFrame, most: int) -> DataFrame:
    """Links among vectors of one length: per block pair and linked vector, its links and the lowest id reached."""
    centres = _fit_cells(entries)
    dealt = stage_table(entries.select("id", "copies", "vector").mapInPandas(
        _visited_cells(centres, most), "id long, copies long, vector array<double>, home int, cells array<int>"), "cells")
    visits = dealt.withColumn("cell", F.explode("cells")).withColumn("guest", (F.col("cell") != F.col("home")).cast("int"))
    parts = np.zeros((len(centres), 2), dtype=int)
    for row in visits.groupBy("cell", "guest").count().collect():
        parts[row["cell"], row["guest"]] = -(-row["count"] // BLOCK_ROWS)
    own_parts = F.element_at(F.lit(parts.ravel().tolist()), 2 * F.col("cell") + F.col("guest") + 1)
    packed = visits.groupBy("cell", "guest", F.pmod(F.xxhash64("id"), own_parts).alias("part")).applyInPandas(
        _pack_blocks(parts), "cell int, block int, others array<int>, ids array<long>, copies array<long>, homes array<int>, "
                             "visits array<int>, matrix binary")
    pairs = (packed.withColumn("other", F.explode("others")).drop("others")
             .withColumn("first", F.least("block", "other")).withColumn("second", F.greatest("block", "other")))
    return stage_table(pairs.groupBy("cell", "first", "second").applyInPandas(_compare_blocks, LINKS), "links")


def embedding_groups(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                     visits: int | None = VISITS) -> DataFrame:
    """Link vectors with a cosine of 0.95 or more and keep one per group.

    Returns one row per input row: ``vec_id, n_links, component_id, kept``.
    ``n_links`` counts the other vectors linked directly, ``component_id`` is the
    smallest id reachable over links and ``kept`` marks the row with that id.

    Equal vectors become one entry with a count. Spherical k-means deals the
    entries to cells. A vector is compared with all vectors of its own cell and of the
    nearest others, ``visits`` cells in all, so the vectors that are moved grow with the table and
    not with the number of cells. A link is missed only if neither end visits the other's
    cell; with ``visits=None`` each vector visits every cell that can hold a link, and none is
    missed. Cells are cut into blocks of bounded size, and each pair of blocks is multiplied
    once. Only link counts and one link per vector leave a pair.

    Vectors that are null or zero, or that hold null, NaN or infinite components,
    link with nothing. Vectors of different lengths don't link; each length is compared
    as a table of its own. Rows without an id link with nothing and are kept. Rows that repeat an id
    with one vector count as copies. Other columns are ignored.
    """
    raw = embeddings.select(F.col(id_col).cast("long").alias("id"),
                            F.col(vector_col).cast("array<double>").alias("vector"))
    sound = F.expr("vector IS NOT NULL AND id IS NOT NULL AND forall(vector, x -> x IS NOT NULL "
                   "AND NOT isnan(x) AND abs(x) < double('inf')) AND exists(vector, x -> x != 0)")
    raw = raw.withColumn("key_a", F.xxhash64("vector")).withColumn("key_b", F.xxhash64(F.lit(1), "vector"))
    rows = raw.withColumn("fits", F.coalesce(sound, F.lit(False)))
    entries = stage_table(rows.where("fits").groupBy("key_a", "key_b").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")), "vectors")

    lengths = sorted(row[0] for row in entries.select(F.size("vector")).distinct().collect())
    found = entries.sparkSession.createDataFrame([], LINKS)
    for length in lengths:
        found = found.union(_linked_vectors(entries.where(F.size("vector") == length), visits))

    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("lowest").alias("b")))
    groups = (entries.select("key_a", "key_b", "id", "copies").join(counts, "id", "left")
              .join(components, "id", "left")
              .where("copies > 1 OR links > 0")
              .select("key_a", "key_b", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "id").alias("component"), F.lit(True).alias("fits")))
    return (rows.select("id", "key_a", "key_b", "fits").join(groups, ["key_a", "key_b", "fits"], "left")
            .select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
