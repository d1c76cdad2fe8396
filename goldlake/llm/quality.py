"""Score documents for quality by attention-based multiple-instance learning.

Labels exist for whole documents, while junk often fills only some passages.  So
every passage is encoded, gated attention learns from the document labels which
passages matter, and the document is scored on the weighted mean of its passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from goldlake.llm.labelled import held_out, labelled_sample
from goldlake.llm.word_arrays import BLANKS, hash_words, separator_table, text_bytes

PASSAGE_WORDS = 40
#: Labelled documents to learn from, by label.
SAMPLE_ROWS = {1: 6000, 0: 3000}
ENCODED, GATES = 16, 8
STEPS, RATE, DECAY = 400, 0.02, 1e-4

#: Classes of bytes counted in each word: all, capitals, digits, ASCII signs, bytes of non-ASCII letters.
BYTE_CLASSES = np.array([
    [1] * 256, [65 <= b <= 90 for b in range(256)], [48 <= b <= 57 for b in range(256)],
    [32 < b < 128 and not chr(b).isalnum() for b in range(256)], [b > 127 for b in range(256)]], np.int32)


def passages(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage and the row it belongs to; a text without words is one passage of zeros."""
    words, rows, counted = hash_words(*text_bytes(column), separator_table(BLANKS), BYTE_CLASSES)
    sizes = np.bincount(rows, minlength=len(column)).astype(np.int64)
    within = np.arange(len(words)) - (np.cumsum(sizes) - sizes)[rows]
    starts = np.flatnonzero(within % PASSAGE_WORDS == 0)
    passage = np.cumsum(within % PASSAGE_WORDS == 0) - 1
    features = np.zeros((len(starts), 12))
    if len(starts):
        total = lambda values: np.add.reduceat(values, starts, axis=0).astype(float)
        n, bytes_by_class = total(np.ones(len(words))), total(counted)
        letters = bytes_by_class[:, :1]
        again = np.zeros(len(words))
        again[1:] = (words[1:] == words[:-1]) & (passage[1:] == passage[:-1])
        grid = np.full((len(starts), PASSAGE_WORDS), np.uint64(2**64 - 1))
        grid[passage, within % PASSAGE_WORDS] = words
        grid.sort(axis=1)
        distinct = 1 + (grid[:, 1:] != grid[:, :-1]).sum(axis=1) - (n < PASSAGE_WORDS)
        signs, capitals = counted[:, 3], counted[:, 1]
        features = np.column_stack([
            np.ones(len(starts)), n / PASSAGE_WORDS, letters[:, 0] / n / 10, bytes_by_class[:, 1:] / letters, total(again) / n, distinct / n,
            total(signs == counted[:, 0]) / n, total(signs > 1) / n, total(2 * capitals > counted[:, 0]) / n])
    empty = np.flatnonzero(sizes == 0)
    features, rows = np.concatenate([features, np.zeros((len(empty), 12))]), np.concatenate([rows[starts], empty])
    order = np.argsort(rows, kind="stable")
    return features[order], rows[order]


def _forward(model: dict, x: np.ndarray, starts: np.ndarray, bag: np.ndarray) -> dict:
    encoded = np.tanh((x - model["mean"]) / model["spread"] @ model["encode"] + model["bias"])
    tanh, gate = np.tanh(encoded @ model["look"]), 1 / (1 + np.exp(-encoded @ model["gate"]))
    attention = np.exp(np.clip((tanh * gate) @ model["weigh"], -30, 30))
    attention /= np.add.reduceat(attention, starts)[bag]
    document = np.add.reduceat(attention[:, None] * encoded, starts)
    score = 1 / (1 + np.exp(-np.clip(document @ model["score"] + model["offset"], -30, 30)))
    return {"encoded": encoded, "tanh": tanh, "gate": gate, "attention": attention, "document": document, "score": score}


def _bags(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First passage of each document, and each passage's document, counted from 0."""
    new = np.ones(len(rows), bool)
    new[1:] = rows[1:] != rows[:-1]
    return np.flatnonzero(new), np.cumsum(new) - 1


def fit(x: np.ndarray, rows: np.ndarray, labels: np.ndarray) -> dict:
    """Encoder, attention and score learned together by gradient steps on the log loss of the document labels."""
    starts, bag = _bags(rows)
    draw = np.random.default_rng(9)
    model = {"mean": x.mean(axis=0), "spread": x.std(axis=0) + 1e-3}
    learned = {"encode": draw.normal(0, 0.3, (x.shape[1], ENCODED)), "bias": np.zeros(ENCODED), "look": draw.normal(0, 0.3, (ENCODED, GATES)),
               "gate": draw.normal(0, 0.3, (ENCODED, GATES)), "weigh": draw.normal(0, 0.3, GATES), "score": np.zeros(ENCODED), "offset": np.zeros(1)}
    scaled = (x - model["mean"]) / model["spread"]
    first, second = ({k: np.zeros_like(v) for k, v in learned.items()} for _ in range(2))
    for step in range(1, STEPS + 1):
        f = _forward(model | learned, x, starts, bag)
        d_score = (f["score"] - labels) / len(labels)
        d_document = d_score[:, None] * learned["score"]
        d_attention = (f["encoded"] * d_document[bag]).sum(axis=1)
        d_weight = f["attention"] * (d_attention - np.add.reduceat(f["attention"] * d_attention, starts)[bag])
        both = d_weight[:, None] * learned["weigh"]
        d_tanh = both * f["gate"] * (1 - f["tanh"] ** 2)
        d_gate = both * f["tanh"] * f["gate"] * (1 - f["gate"])
        d_encoded = f["attention"][:, None] * d_document[bag] + d_tanh @ learned["look"].T + d_gate @ learned["gate"].T
        inner = d_encoded * (1 - f["encoded"] ** 2)
        slope = {"encode": scaled.T @ inner, "bias": inner.sum(axis=0), "look": f["encoded"].T @ d_tanh, "gate": f["encoded"].T @ d_gate,
                 "weigh": (f["tanh"] * f["gate"]).T @ d_weight, "score": f["document"].T @ d_score, "offset": d_score.sum(keepdims=True)}
        for k, g in slope.items():
            g = g + DECAY * learned[k]
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.999 * second[k] + 0.001 * g * g
            learned[k] = learned[k] - RATE * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return model | learned


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with one more column, ``score`` from 0 to 1: how likely a reader would call the text good.

    Learns from at most 9,000 labelled documents outside the held-out fold, of which
    only the passage features reach the driver; then every passage of every text is
    scored.  Null and empty texts count as one empty passage.  Without labels, or
    with labels of one class only, every score is that class's share (1 if there
    are none).  A column already named ``score`` is replaced.
    """
    sample = labelled_sample(docs, labels, "quality", SAMPLE_ROWS)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, rows = passages(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows)), batch.column("label").take(pa.array(rows)).cast(pa.int64()),
                 pa.array([r.tobytes() for r in x.astype(np.float32)], pa.binary())], names=["doc_id", "label", "features"])

    known = sample.select("doc_id", "label", "text").mapInArrow(encode, "doc_id long, label long, features binary").toPandas().sort_values("doc_id", kind="stable")
    share = float(known.label.mean()) if len(known) else 1.0
    model = None
    if known.label.nunique() > 1:
        x = np.frombuffer(b"".join(map(bytes, known.features)), np.float32).reshape(len(known), -1).astype(float)
        rows = known.doc_id.to_numpy()
        model = fit(x, rows, known.label.to_numpy()[_bags(rows)[0]])
    docs = docs.drop("score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if model is None or not batch.num_rows:
                scores = np.full(batch.num_rows, share)
            else:
                x, rows = passages(batch.column("text"))
                scores = _forward(model, x, *_bags(rows))["score"]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*batch.schema.names, "score"])

    return docs.mapInArrow(score, T.StructType([*docs.schema, T.StructField("score", T.DoubleType())]))


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality score of every document, and whether it lies in the fold that nothing was learned from."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    scored = quality_scores(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
