"""Approximate nearest neighbours by cosine, with an adaptive scan over dimensions.

Vectors lie in lists around centroids, and a query reads the lists nearest to it. Within a list, vectors
and query are rotated at random, so that a distance over the first few dimensions foretells the whole
one; after each block of dimensions a test abandons the candidates that are too far with near certainty.
What remains is measured exactly on the original vectors. Queries that found too few vectors this way read
all lists, without that test.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.storage import hashed_share, settled

#: Vectors that the number of lists to read and first bounds are learned from, about. Centroids are learned from
#: as many, or from FOR_EACH_LIST for each list if that is more. Lists grow with the square root of the table.
SAMPLE, FOR_EACH_LIST = 16_384, 16
DIMENSIONS, CERTAINTY = 16, 2.1
#: Share of the sample's true neighbours that the lists read must hold.
COVERED = 0.98
#: Neighbours beyond those asked for within the first bound, in case the test abandons one.
SPARE = 3
#: Rows of a list, and queries, that one task compares.
PART = 8192


@dataclass
class ListIndex:
    sample: np.ndarray
    sample_ids: np.ndarray
    sample_lists: np.ndarray
    centroids: np.ndarray
    rotation: np.ndarray
    probes: int


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector has a direction: not NULL, not zero, all components finite."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.coalesce(finite & F.exists(column, lambda x: x != 0), F.lit(False)))


def nearest_list(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The list of each vector, found for a few thousand at a time."""
    return np.concatenate([(x[i : i + 4096] @ centroids.T).argmax(1) for i in range(0, len(x), 4096)])


def build_index(vectors: DataFrame, rows: int, neighbours: int, seed: int = 3) -> ListIndex:
    """Learn centroids from a sample chosen by a hash of vec_id, and how many lists a query must read."""
    lists = max(1, int(rows**0.5) // 2)
    some = hashed_share(vectors, "vec_id", max(SAMPLE, FOR_EACH_LIST * lists)).toPandas().sort_values("vec_id")
    x, rng = unit(np.stack(some["embedding"]).astype(np.float64)).astype(np.float32), np.random.default_rng(seed)
    # Equal vectors would start as equal centroids, and all but one of their lists could stay empty.
    starts = x[np.sort(np.unique(x, axis=0, return_index=True)[1])]
    centroids = starts[:lists].copy()
    for _ in range(10):
        home = nearest_list(x, centroids)
        total = np.zeros_like(centroids)
        np.add.at(total, home, x)
        size = np.linalg.norm(total, axis=1, keepdims=True)
        centroids = np.where(size > 0, total / np.maximum(size, 1e-9), centroids)
    kept = slice(None, None, -(-len(x) // (2 * SAMPLE)))
    x, ids = x[kept], some["vec_id"].to_numpy()[kept]
    home, tried = nearest_list(x, centroids), min(len(x), 512)
    near = x[:tried] @ x.T
    near[np.arange(tried), np.arange(tried)] = -2
    best = np.argsort(-near, 1)[:, :neighbours]
    place = np.argsort(np.argsort(-(x[:tried] @ centroids.T), 1), 1)
    probes = int(np.quantile(np.take_along_axis(place, home[best], 1), COVERED, method="higher")) + 1
    return ListIndex(x, ids, home, centroids, np.linalg.qr(rng.normal(size=(x.shape[1],) * 2))[0].astype(np.float32), min(probes, len(centroids)))


def scan_list(index: ListIndex, ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, bounds: np.ndarray, neighbours: int, certainty: float = CERTAINTY) -> pd.DataFrame:
    """Each query's nearest vectors of one list: query_id, vec_id, score. ``bounds`` are squared distances within which its neighbours lie.

    With an infinite ``certainty`` only candidates that are surely too far are abandoned.
    """
    b, q = unit(vectors).astype(np.float32) @ index.rotation, unit(queries).astype(np.float32) @ index.rotation
    size, found = b.shape[1], []
    for i in range(0, len(q), 256):
        limit = bounds[i : i + 256]
        for d in range(0, size, DIMENSIONS):
            x, y = q[i : i + 256, d : d + DIMENSIONS], b[:, d : d + DIMENSIONS]
            seen = min(size, d + DIMENSIONS)
            slack = min(1.0, (1 + certainty / seen**0.5) ** 2 * seen / size)
            if d == 0:
                so_far = (x * x).sum(1)[:, None] + (y * y).sum(1) - 2 * x @ y.T
                row, column = np.nonzero((so_far <= limit[:, None] * slack + 1e-5) & (query_ids[i : i + 256, None] != ids))
                so_far = so_far[row, column]
            else:
                so_far = so_far + ((x[row] - y[column]) ** 2).sum(1)
                keep = so_far <= limit[row] * slack + 1e-5
                row, column, so_far = row[keep], column[keep], so_far[keep]
        for k in range(0, len(row), 200_000):
            u, v = queries[i + row[k : k + 200_000]], vectors[column[k : k + 200_000]]
            score = (u * v).sum(1) / np.sqrt((u * u).sum(1) * (v * v).sum(1))
            part = pd.DataFrame({"query_id": query_ids[i + row[k : k + 200_000]], "vec_id": ids[column[k : k + 200_000]], "score": score})
            found.append(part.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(neighbours))
    empty = pd.DataFrame({"query_id": np.zeros(0, np.int64), "vec_id": np.zeros(0, np.int64), "score": np.zeros(0)})
    return pd.concat([empty, *found]).sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(neighbours)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, neighbours: int = 5) -> DataFrame:
    """query_id, rank, vec_id and score (cosine) of each query's nearest vectors, itself left out.

    Both tables have vec_id (long) and embedding (array of float). Vectors without a direction take no part, and
    those of different lengths aren't compared. Equal scores go to the smaller vec_id; a query with fewer candidates
    gets them all.
    """
    vectors, queries = usable(vectors).select("vec_id", "embedding"), usable(queries).select("vec_id", "embedding")
    found = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    length = F.size("embedding")
    for size, rows in vectors.groupBy(length).count().collect():
        found = found.union(_nearest_of_one_length(vectors.where(length == size), queries.where(length == size), rows, neighbours))
    return found


def _nearest_of_one_length(vectors: DataFrame, queries: DataFrame, rows: int, neighbours: int) -> DataFrame:
    result = "query_id long, vec_id long, score double"
    index = build_index(vectors, rows, neighbours)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                near = unit(np.stack(batch["embedding"]).astype(np.float64)).astype(np.float32) @ index.centroids.T
                yield batch.assign(list=near.argmax(1))

    dealt = settled(vectors.mapInPandas(assign, "vec_id long, embedding array<float>, list int"))
    sizes = dealt.groupBy("list").agg(F.ceil(F.count("*") / PART).alias("parts"))

    def search(queries: DataFrame, probes: int, certainty: float) -> DataFrame:
        def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for i in range(0, len(batch), 512):
                    some = batch.iloc[i : i + 512]
                    q = unit(np.stack(some["embedding"]).astype(np.float64)).astype(np.float32)
                    lists = np.argsort(-(q @ index.centroids.T), 1)[:, :probes]
                    read = np.zeros((len(q), len(index.centroids)), bool)
                    np.put_along_axis(read, lists, True, 1)
                    # The lists read hold these vectors, so the query's neighbours lie within the distance of the last of a few.
                    near = np.where(read[:, index.sample_lists] & (some["vec_id"].to_numpy()[:, None] != index.sample_ids), q @ index.sample.T, -2)
                    few = neighbours + SPARE
                    worst = -np.partition(-near, few - 1, 1)[:, few - 1] if near.shape[1] > few else np.full(len(q), -2)
                    yield some.assign(bound=np.where(worst > -2, 2 - 2 * worst.astype(float), 5.0), lists=list(lists))

        asked = queries.mapInPandas(probe, "vec_id long, embedding array<float>, bound double, lists array<int>").select("vec_id", "embedding", "bound", F.explode("lists").alias("list"))
        asked = settled(asked)
        # One row for each list, so about half the square root of the table's rows.
        parts = F.broadcast(sizes.join(asked.groupBy("list").agg(F.ceil(F.count("*") / PART).alias("shares")), "list"))
        every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
        hosts = dealt.join(parts, "list").withColumn("part", F.expr("pmod(xxhash64(vec_id), parts)")).withColumn("share", every("shares"))
        guests = asked.join(parts, "list").withColumn("share", F.expr("pmod(xxhash64(vec_id), shares)")).withColumn("part", every("parts"))

        def scan(base: pd.DataFrame, query: pd.DataFrame) -> pd.DataFrame:
            if not len(base) or not len(query):
                return pd.DataFrame(columns=["query_id", "vec_id", "score"])
            stack = lambda x: np.stack(x["embedding"]).astype(np.float64)
            return scan_list(index, base["vec_id"].to_numpy(), stack(base), query["vec_id"].to_numpy(), stack(query), query["bound"].to_numpy(), neighbours, certainty)

        keys = ["list", "part", "share"]
        found = hosts.select(*keys, "vec_id", "embedding").groupBy(*keys).cogroup(guests.select(*keys, "vec_id", "embedding", "bound").groupBy(*keys)).applyInPandas(scan, result)
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")

    found = settled(search(queries, index.probes, CERTAINTY))
    served = found.where(F.col("rank") == neighbours).select(F.col("query_id").alias("vec_id"))
    short = settled(queries.join(served, "vec_id", "left_anti"))
    if short.isEmpty():
        return found
    again = search(short, len(index.centroids), float("inf"))
    return found.join(served.withColumnRenamed("vec_id", "query_id"), "query_id", "left_semi").select(found.columns).union(again)
