"""Labelled documents to learn from: a bounded, repeatable sample that leaves one fold out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(id_column: str = "doc_id") -> Column:
    """True for the fifth of all ids that no model learns from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows_per_class: dict[int, int]) -> DataFrame:
    """(doc_id, text, label) for at most so many documents of each class, outside the held-out fold.

    The rows are those with the smallest hash of their id, so the sample does not
    depend on how the tables are stored.  Unlabelled rows and null ids are left out.
    """
    known = labels.where(~held_out()).select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).alias("label")).where("doc_id IS NOT NULL")
    chosen = None
    for value, rows in rows_per_class.items():
        part = known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
        chosen = part if chosen is None else chosen.unionByName(part)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # The sample has at most the given number of rows, so it can be broadcast.
    return texts.join(F.broadcast(chosen), "doc_id")
