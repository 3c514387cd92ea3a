"""Near-duplicate vectors within a label, compared tile by tile along their principal components.

Vectors are rotated so that the dimensions with the largest spread come first. The product over these plus
the product of what is left of both lengths bounds a cosine from above; pairs that can't reach the threshold
are dropped after the first dimensions, the others go on. The pairs found are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.components import components
from orderlens.llm.storage import settled
from orderlens.llm.vector_search import unit, usable

#: Vectors on either side of a tile, and dimensions in a step.
TILE, STEP = 4096, 16


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each length of vector the principal axes of all directions, largest spread first."""

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, rows in batch.groupby(batch["embedding"].str.len()):
                x = unit(np.stack(rows["embedding"]).astype(np.float64))
                total[size] = total.get(size, 0) + x.T @ x
        for size, m in total.items():
            yield pd.DataFrame({"size": size, "cell": np.arange(m.size), "value": m.ravel()})

    cells = vectors.select("embedding").mapInPandas(moments, "size int, cell int, value double").groupBy("size", "cell").agg(F.sum("value").alias("value")).toPandas()
    by_size = {size: rows.sort_values("cell")["value"].to_numpy().reshape(size, size) for size, rows in cells.groupby("size")}
    return {int(size): np.linalg.eigh(m)[1][:, ::-1] for size, m in by_size.items()}


def similar_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i, j) with a cosine of at least ``least`` between a[i] and b[j]."""
    x, y = (unit(v) @ axes for v in (a, b))
    rest = lambda v: np.sqrt(np.maximum(0, np.cumsum((v * v)[:, ::-1], 1)[:, ::-1]))
    left, right = rest(x), rest(y)
    for i in range(0, len(x), 512):
        so_far = x[i : i + 512, :STEP] @ y[:, :STEP].T
        bound = so_far + left[i : i + 512, STEP][:, None] * right[:, STEP] if x.shape[1] > STEP else so_far
        row, column = np.nonzero(bound >= least - 1e-9)
        so_far = so_far[row, column]
        for d in range(STEP, x.shape[1], STEP):
            end = min(x.shape[1], d + STEP)
            so_far = so_far + (x[i + row, d:end] * y[column, d:end]).sum(1)
            bound = so_far + left[i + row, end] * right[column, end] if end < x.shape[1] else so_far
            keep = bound >= least - 1e-9
            row, column, so_far = row[keep], column[keep], so_far[keep]
        u, v = a[i + row], b[column]
        keep = (u * v).sum(1) / np.sqrt((u * u).sum(1) * (v * v).sum(1)) >= least
        yield i + row[keep], column[keep]


def _roots(n: int, pairs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of n rows the first one that it is connected with."""
    up = np.arange(n)
    for a, b in pairs:
        while (up[a] != up[b]).any():
            np.minimum.at(up, np.maximum(up[a], up[b]), np.minimum(up[a], up[b]))
            while (up != up[up]).any():
                up = up[up]
    return up


def vector_duplicates(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """vec_id, n_links, component_id and kept for each row of ``vectors`` (vec_id long, embedding, label).

    Vectors of one label are linked when their cosine is at least ``least``; those without a label or a
    direction, and of different lengths, aren't. n_links counts the other rows linked directly, component_id
    is the smallest vec_id reachable, and kept says whether that is the row's own. Equal vectors are compared
    once and counted as often as they occur.
    """
    known = usable(vectors).where("label IS NOT NULL AND vec_id IS NOT NULL").select("vec_id", "embedding", "label")
    distinct = settled(known.groupBy("label", "embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")))
    axes = principal_axes(distinct)
    sized = distinct.withColumn("size", F.size("embedding"))
    groups = sized.groupBy("label", "size").agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    own = sized.join(groups, ["label", "size"]).withColumn("own", F.expr("pmod(xxhash64(first), tiles)")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    tiles = own.select("label", "size", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "first", "copies", "embedding")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["own", "first"])
        x, n, side = np.stack(rows["embedding"]).astype(np.float64), rows["copies"].to_numpy(), rows["own"].to_numpy()
        cut = int((side == rows["i"].iloc[0]).sum())
        one = rows["i"].iloc[0] == rows["j"].iloc[0]
        links, pairs = np.zeros(len(rows), np.int64), []
        for a, b in similar_pairs(x[:cut], x if one else x[cut:], axes[x.shape[1]], least):
            b = b if one else b + cut
            a, b = (a[a != b], b[a != b]) if one else (a, b)
            links += np.bincount(a, n[b], len(rows)).astype(np.int64)
            if not one:
                links += np.bincount(b, n[a], len(rows)).astype(np.int64)
            pairs.append((a, b))
        first = rows["first"].to_numpy()
        return pd.DataFrame({"first": first, "links": links, "root": first[_roots(len(rows), pairs)]})

    found = settled(tiles.groupBy("label", "size", "i", "j").applyInPandas(compare, "first long, links long, root long"))
    groups_of = components(found.select(F.col("first").alias("a"), F.col("root").alias("b")).where("a <> b"))
    links = found.groupBy("first").agg(F.sum("links").alias("links")).join(groups_of.withColumnRenamed("node", "first"), "first", "left")
    # The same vec_id may stand on several rows; a row finds its class by its label and vector.
    classes = distinct.join(links, "first").select(
        F.col("label").alias("of_label"), F.col("embedding").alias("of"), (F.col("links") + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component")
    )
    rows = vectors.select("vec_id", "embedding", "label")
    joined = rows.join(classes, (F.col("label") == F.col("of_label")) & (F.col("embedding") == F.col("of")), "left")
    component = F.coalesce("component", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
