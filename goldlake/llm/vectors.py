"""Approximate nearest neighbours by largest inner product, with balanced posting lists.

A sample is halved again and again into lists of equal size, whose means are the
centroids.  Every vector enters the list of its nearest centroid, and vectors near
a boundary enter the neighbouring lists too.  Centroids are searched through a
graph held in memory.  A query reads the lists whose centroids are not much
farther than the nearest one; how much is set by measuring recall on the sample.
Neighbouring lists are stored together in cells, and a query gets one answer from
each cell, however many of its lists it reads.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from goldlake.llm.stored import stored

NEIGHBOURS = 20
#: Vectors the centroids are learned from, at most.
SAMPLE_ROWS = 20_000
#: Vectors per list, as long as the sample can carry so many lists.
LIST_ROWS = 400
#: Bytes of vectors of a cell, and queries that read it, that one task compares; larger cells and more queries are split.
PART_BYTES, BLOCK_QUERIES = 64 << 20, 4_000
#: Cells of a small table, for several tasks to share the work.
LEAST_CELLS = 8
#: A vector also enters lists whose centroid is at most so much farther than its nearest one, up to so many.
BOUNDARY_RATIO, COPIES = 1.02, 3
#: Recall the reading of lists is set to on the sample.
TARGET_RECALL = 0.97
GRAPH_LINKS = 16


def balanced_parts(sample: np.ndarray, lists: int) -> list[np.ndarray]:
    """Equal parts of neighbours, each cut off along the line between two means of what it is cut from."""
    if lists < 2 or len(sample) < 2:
        return [sample]
    ends = sample[[0, int(np.argmin(sample @ sample[0]))]]
    for _ in range(4):
        near = (sample @ (ends[1] - ends[0])) > 0
        if near.all() or not near.any():
            break
        ends = np.stack([sample[~near].mean(axis=0), sample[near].mean(axis=0)])
    order = np.argsort(sample @ (ends[1] - ends[0]), kind="stable")
    cut = len(sample) * (lists // 2) // lists
    return balanced_parts(sample[order[:cut]], lists // 2) + balanced_parts(sample[order[cut:]], lists - lists // 2)


def balanced_centroids(sample: np.ndarray, lists: int) -> np.ndarray:
    """Unit means of equal parts of the sample; parts that follow each other are neighbours."""
    means = np.stack([part.mean(axis=0) for part in balanced_parts(sample, lists)])
    return means / np.maximum(np.linalg.norm(means, axis=1, keepdims=True), 1e-12)


def centroid_graph(centroids: np.ndarray) -> np.ndarray:
    """Each centroid's nearest other ones, and two far ones that keep the graph in one piece."""
    n, rows = len(centroids), []
    for lo in range(0, n, 1024):
        near = np.argsort(-(centroids[lo:lo + 1024] @ centroids.T), axis=1, kind="stable")[:, :GRAPH_LINKS + 1]
        ring = (np.arange(lo, lo + len(near))[:, None] + np.array([1, max(1, n // 2)])) % n
        rows.append(np.concatenate([near, ring, *([ring[:, :1]] * (GRAPH_LINKS + 1 - near.shape[1]))], axis=1))
    return np.concatenate(rows)


def search_centroids(vectors: np.ndarray, centroids: np.ndarray, graph: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For each vector the ``width`` nearest centroids that a walk through the graph finds, and their squared distances."""
    n, width = len(centroids), min(width, len(centroids))
    seen = np.zeros((len(vectors), n), bool)
    entry = np.unique(np.linspace(0, n - 1, max(width, int(np.sqrt(n)))).astype(np.int64))
    found = np.broadcast_to(entry, (len(vectors), len(entry)))
    row = np.arange(len(vectors))[:, None]
    seen[row, found] = True
    score = vectors @ centroids[entry].T
    opened = np.zeros(found.shape, bool)
    while True:
        best = np.argsort(-score, axis=1, kind="stable")[:, :width]
        found, score, opened = found[row, best], score[row, best], opened[row, best]
        if opened.all():
            return found, np.maximum(2 - 2 * score, 1e-12)
        # Opens the nearest centroids not opened yet.
        step = np.argsort(opened, axis=1, kind="stable")[:, :8]
        new = graph[found[row, step]].reshape(len(vectors), -1)
        opened[row, step] = True
        fresh = ~seen[row, new]
        seen[row, new] = True
        gain = np.where(fresh, np.einsum("ij,ikj->ik", vectors, centroids[new]), -np.inf)
        order = np.argsort(new, axis=1, kind="stable")
        twice = np.zeros(new.shape, bool)
        twice[row, order[:, 1:]] = new[row, order[:, 1:]] == new[row, order[:, :-1]]
        gain[twice] = -np.inf
        found, score = np.concatenate([found, new], axis=1), np.concatenate([score, gain], axis=1)
        opened = np.concatenate([opened, np.isinf(gain)], axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _lifted(vectors: np.ndarray, longest: float, query: bool) -> np.ndarray:
    """Unit vectors with one more component, whose distances rank like inner products."""
    if query:
        return np.column_stack([vectors / np.linalg.norm(vectors, axis=1, keepdims=True), np.zeros(len(vectors))])
    scaled = vectors / longest
    return np.column_stack([scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))])


def _lists(vectors: np.ndarray, index: dict, ratio: float, most: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, list) for every list whose centroid is within ``ratio`` of the nearest one's distance."""
    rows, lists = [], []
    for lo in range(0, len(vectors), 512):
        found, distance = search_centroids(vectors[lo:lo + 512], index["centroids"], index["graph"], most)
        near = distance <= ratio**2 * distance[:, :1]
        r, c = np.nonzero(near)
        rows.append(r + lo)
        lists.append(found[r, c])
    return np.concatenate([np.zeros(0, np.int64), *rows]), np.concatenate([np.zeros(0, np.int64), *lists])


def fit_index(sample: np.ndarray, rows: int, longest: float) -> dict:
    """Centroids, their graph, and the ratio and number of lists that a query needs for the target recall."""
    lifted = _lifted(sample, longest, False)
    lists = int(np.clip(rows // LIST_ROWS, 1, max(1, len(sample) // 8)))
    centroids = balanced_centroids(lifted, lists)
    index = {"centroids": centroids, "graph": centroid_graph(centroids), "longest": longest}
    probes = _lifted(sample[:256], longest, True)
    truth = np.argsort(-(probes @ lifted.T), axis=1, kind="stable")[:, :NEIGHBOURS + 1]
    row, own = _lists(lifted, index, BOUNDARY_RATIO, COPIES)
    member = np.zeros((len(lifted), len(centroids)), bool)
    member[row, own] = True
    for ratio in np.arange(1.0, 3.0, 0.02):
        read = np.zeros((len(probes), len(centroids)), bool)
        read[_lists(probes, index, ratio, len(centroids))] = True
        if np.mean([(member[t] & read[k]).any(axis=1).mean() for k, t in enumerate(truth[:, 1:])] if len(sample) > 1 else 1) >= TARGET_RECALL:
            break
    return index | {"ratio": float(ratio), "most": int(read.sum(axis=1).max())}


def usable(vector) -> F.Column:
    """Not null or empty, only finite components, and not zero."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _enter_lists(index: dict, cells: int, query: bool):
    """One row per vector and cell, with the lists of the cell that the vector enters or the query reads."""
    ratio, most = (index["ratio"], index["most"]) if query else (BOUNDARY_RATIO, COPIES)

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for lo in range(0, whole.num_rows, 1024):
                batch = whole.slice(lo, 1024)
                rows, lists = _lists(_lifted(_matrix(batch.column(1)), index["longest"], query), index, ratio, most)
                place = rows * cells + lists * cells // len(index["centroids"])
                order = np.argsort(place, kind="stable")
                place, lists = place[order], lists[order]
                start = np.flatnonzero(np.diff(place, prepend=-1))
                row, cell = np.divmod(place[start], cells)
                grouped = pa.ListArray.from_arrays(pa.array(np.append(start, len(place)), pa.int32()), pa.array(lists, pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cell, pa.int32()), batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)), grouped],
                    names=["cell", "vec_id", "vector", "lists"])

    return enter


def _by_list(table: pa.Table) -> dict[int, np.ndarray]:
    """Numbers of a table's rows, for each list they name."""
    column = table.column("lists").combine_chunks()
    row, lists = np.repeat(np.arange(len(column)), column.value_lengths().to_numpy()), column.flatten().to_numpy()
    order = np.argsort(lists, kind="stable")
    names, start = np.unique(lists[order], return_index=True)
    return dict(zip(names.tolist(), np.split(row[order], start[1:])))


def _nearest_of_all(asked: np.ndarray, own: np.ndarray, ids: np.ndarray, own_id: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Exactly the ``count`` best of all vectors given, ties to smaller ids, and their scores."""
    best, score = np.zeros(0, np.int64), np.zeros(0)
    for lo in range(0, len(own), 8192):
        best = np.concatenate([best, ids[lo:lo + 8192]])
        score = np.concatenate([score, (asked * own[lo:lo + 8192]).sum(axis=1)])
        order = np.lexsort((best, -score))
        order = order[best[order] != own_id][:count]
        best, score = best[order], score[order]
    return best, score


def _compare(count: int):
    """The best ``count`` vectors of one part of a cell for each query that reads it.

    A buffer holds the best vectors by a fast product.  Where so many are equally
    near that the buffer may have lost one that counts, the query is compared with
    all vectors of its lists once more.
    """
    # No vector has more than count + 1 equals, each in up to COPIES lists.
    keep = COPIES * (2 * count + 2)

    def compare(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        out = []
        if vectors.num_rows and queries.num_rows:
            flat = vectors.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
            own, asked = flat.reshape(vectors.num_rows, -1), _matrix(queries.column("vector").combine_chunks())
            own_ids, asked_ids = (t.column("vec_id").to_numpy() for t in (vectors, queries))
            best, score = np.zeros((len(asked), keep), np.int64), np.full((len(asked), keep), -np.inf)
            readers, held = _by_list(queries), _by_list(vectors)
            for name, members in held.items():
                reader = readers.get(name, ())
                for lo in range(0, len(members) if len(reader) else 0, 2048):
                    some = members[lo:lo + 2048]
                    both = np.concatenate([score[reader], asked[reader] @ own[some].astype(np.float64).T], axis=1)
                    top = np.argpartition(-both, keep - 1, axis=1)[:, :keep]
                    score[reader] = np.take_along_axis(both, top, axis=1)
                    best[reader] = np.where(top < keep, np.take_along_axis(best[reader], np.minimum(top, keep - 1), axis=1), some[np.maximum(top - keep, 0)])
            for lo in range(0, len(asked), 256):
                part, rows, own_id = asked[lo:lo + 256], best[lo:lo + 256], asked_ids[lo:lo + 256, None]
                # Summed pair by pair, so that equal vectors get equal scores.
                exact = (part[:, None, :] * own[rows]).sum(axis=2)
                exact[np.isinf(score[lo:lo + 256]) | (own_ids[rows] == own_id)] = -np.inf
                order = np.lexsort((own_ids[rows], -exact), axis=1)
                ids, exact = np.take_along_axis(own_ids[rows], order, axis=1), np.take_along_axis(exact, order, axis=1)
                real = np.isfinite(exact)
                real[:, 1:] &= (ids[:, 1:] != ids[:, :-1]) | (exact[:, 1:] != exact[:, :-1])
                real &= np.cumsum(real, axis=1) <= count
                # The last one listed must stand clear of the worst in the buffer, by more than rounding.
                last = np.where(real, exact, np.inf).min(axis=1)
                worst = score[lo:lo + 256].min(axis=1)
                crowded = np.isfinite(worst) & (last - worst <= 1e-9 * np.abs(score[lo:lo + 256]).max(axis=1))
                for k in np.flatnonzero(crowded):
                    lists = queries.column("lists")[lo + int(k)].as_py()
                    members = np.unique(np.concatenate([held[name] for name in lists if name in held]))
                    found = _nearest_of_all(part[k], own[members], own_ids[members], int(own_id[k, 0]), count)
                    out.append((np.full(len(found[0]), own_id[k, 0]), *found))
                real &= ~crowded[:, None]
                out.append((np.broadcast_to(own_id, ids.shape)[real], ids[real], exact[real]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(dict(zip(["query_id", "vec_id", "score"], map(pa.array, columns))))

    return compare


def nearest_neighbours(embeddings: DataFrame, queries, count: int = NEIGHBOURS) -> DataFrame:
    """(query_id, rank, vec_id, score): the nearest vectors found for every row that the condition ``queries`` picks.

    Score is the inner product in double precision; equal scores rank by smaller
    id, and a row never finds its own id.  Vectors that are null, empty or zero, or
    hold null or non-finite components, take no part, nor do vectors of another
    length than most, nor rows with a null id.  Of equal vectors only the
    ``count + 1`` with the smallest ids are listed, since no other can be among the
    nearest.  An empty table gives no rows.
    """
    valid = embeddings.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    valid = valid.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"), F.coalesce(queries, F.lit(False)).alias("asked"))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    shape = valid.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("rows"), F.sqrt(F.max(squares)).alias("longest")).orderBy(
        F.desc("rows"), "length").first()
    if shape is None:
        return embeddings.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    valid = valid.where(F.size("vector") == shape.length)
    sample = valid.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vector").toArrow()
    index = fit_index(_matrix(sample.column(0).combine_chunks()), shape.rows, shape.longest)

    copies = Window.partitionBy("vector").orderBy("vec_id")
    listed = valid.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= count + 1).select("vec_id", "vector")
    schema = f"cell int, vec_id long, vector {valid.schema['vector'].dataType.simpleString()}, lists array<int>"
    part_rows = max(1, PART_BYTES // (4 * shape.length))
    cells = max(LEAST_CELLS, math.ceil(2 * shape.rows / part_rows))
    lists = stored(listed.mapInArrow(_enter_lists(index, cells, False), schema), "vector-lists")
    reads = stored(valid.where("asked").select("vec_id", "vector").mapInArrow(_enter_lists(index, cells, True), schema), "vector-reads")
    # One row per cell, of which there are no more than lists.
    pieces = (
        lists.groupBy("cell").agg(F.ceil(F.count("*") / part_rows).cast("int").alias("parts"))
        .join(reads.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_QUERIES).cast("int").alias("blocks")), "cell")
    )
    part, block = (F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int") for n in ("parts", "blocks"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    lists = lists.join(F.broadcast(pieces), "cell").select("cell", part.alias("part"), every("blocks").alias("block"), "vec_id", "vector", "lists")
    reads = reads.join(F.broadcast(pieces), "cell").select("cell", every("parts").alias("part"), block.alias("block"), "vec_id", "vector", "lists")
    cell = ["cell", "part", "block"]
    found = lists.groupBy(*cell).cogroup(reads.groupBy(*cell)).applyInArrow(_compare(count), "query_id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def neighbour_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, among all vectors."""
    return nearest_neighbours(spark.read.parquet(f"{source_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
