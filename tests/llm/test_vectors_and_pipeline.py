"""Vector search against all pairs, and the whole pipeline on the smallest tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from goldlake.llm import vectors


def test_neighbours_of_clustered_vectors_copies_and_odd_rows(spark):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(30, 16))
    own = np.concatenate([centres[rng.integers(0, 30, 3000)] + 0.4 * rng.normal(size=(3000, 16)), np.repeat(centres[:1], 500, axis=0)]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(own)]
    odd = [(10_000, None), (10_020, [0.0] * 16), (10_040, [float("nan")] * 16), (10_060, [1.0]), (None, [1.0] * 16), (10_080, [None] * 16), (10_100, [])]
    found = vectors.nearest_neighbours(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0).toPandas()
    exact = own.astype(float)
    hits = 0
    for query, part in found.sort_values("rank").groupby("query_id"):
        score = (exact * exact[query]).sum(axis=1)
        score[query] = -np.inf
        hits += len(set(part.vec_id) & set(np.lexsort((np.arange(len(exact)), -score))[:20]))
        assert list(part["rank"]) == list(range(1, 21)) and np.allclose(part.score, score[part.vec_id])
    assert found.query_id.nunique() == 70 and hits / (20 * 70) >= 0.9


def test_many_equally_near_vectors_rank_by_id(spark):
    rng = np.random.default_rng(5)
    rows = [(0, [1.0, 0.0, 0.0])]
    for i, angle in enumerate(rng.permutation(390)):
        rows.append((i + 1, [0.5, float(np.cos(angle)), float(np.sin(angle))]))
    rows += [(1000 + i, [0.4, float(x), 0.1]) for i, x in enumerate(rng.normal(size=300))]
    found = vectors.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") == 0).orderBy("rank").collect()
    assert [r.vec_id for r in found] == list(range(1, 21)) and {r.score for r in found} == {0.5}


def test_few_and_no_vectors(spark):
    rows = spark.createDataFrame([(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [2.0, 0.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in vectors.nearest_neighbours(rows, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2.0), (0, 2, 2, 2.0)]
    assert vectors.nearest_neighbours(rows.limit(0), F.lit(True)).count() == 0


def test_pipeline_keeps_columns_and_packs_what_is_left(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    pieces = corpus_pipeline.run(spark, sf_small)
    packed = pieces.select("doc_id").distinct().count()
    assert 0.5 * docs.count() < packed < docs.count()
    first = corpus_pipeline.STAGES[1][1](spark, docs, sf_small)
    assert first.columns == docs.columns and first.count() == docs.count()
