"""Remove lines that many documents share, decided on sorted hashes and returned as keep bitmaps.

Lines travel as 128-bit hashes with their document and position.  They are dealt
out by ranges of hash and document, so a line that a third of all documents share
spreads over many tasks, and a document's repeats of a line meet in one, where they
count once.  Each task streams its sorted rows once.
A run of equal hashes inside one batch is decided on the spot; a run that touches
the edge of a batch leaves a partial count, and the partial counts of a hash are
added up afterwards.  The text itself is only read again to apply the bitmaps.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldlake.llm.stored import stored
from goldlake.llm.word_arrays import BLANKS

MIN_DOCUMENTS = 10
#: Lines of more words than this are passages, which hardly ever recur by chance.
LONG_WORDS = 50
#: Tasks over which the undecided places of one line are spread.
SALTS = 32

_LINES = "h1 long, h2 long, doc string, line int"
_DECISIONS = "h1 long, h2 long, doc string, line int, new_doc int, open boolean"


def _document_key(id_column: str, text_column: str):
    """Tells rows apart by id and text, so repeated and null ids do no harm."""
    return F.concat_ws(":", F.coalesce(F.col(id_column).cast("string"), F.lit("")), F.xxhash64(F.col(text_column)))


def _line_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of every line; its lowest bit, in ``h2``, tells whether the line is long."""
    for batch in batches:
        digests, docs, lines = [], [], []
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            for k, line in enumerate((text.as_py() or b"").lower().split(b"\n")):
                if key := line.strip(BLANKS):
                    digest = xxhash.xxh3_128_intdigest(key) & ~1 | (len(key) > 2 * LONG_WORDS and len(key.split()) > LONG_WORDS)
                    digests.append(digest.to_bytes(16, "big"))
                    docs.append(doc)
                    lines.append(k)
        halves = np.frombuffer(b"".join(digests), ">i8").astype(np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays(
            [pa.array(halves[:, 0].copy()), pa.array(halves[:, 1].copy()), pa.array(docs, pa.string()), pa.array(lines, pa.int32())],
            names=["h1", "h2", "doc", "line"])


def _decide(min_documents: int, long_documents: int, keep_first: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Streams lines sorted by hash, document and position; yields lines to drop and lines of undecided runs."""

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            h1, h2 = (batch.column(i).to_numpy() for i in (0, 1))
            docs = batch.column(2).to_pandas().to_numpy()
            starts_run = np.ones(n, bool)
            starts_run[1:] = (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])
            new_doc = starts_run.copy()
            new_doc[1:] |= docs[1:] != docs[:-1]
            if last == (h1[0], h2[0], docs[0]):
                new_doc[0] = False
            last = (h1[-1], h2[-1], docs[-1])
            run = np.cumsum(starts_run) - 1
            shared = np.bincount(run, weights=new_doc)[run] >= np.where(h2 & 1, long_documents, min_documents)
            edge = (run == 0) | (run == run[-1])
            drop = shared & ~edge & ~(starts_run & keep_first)
            chosen = np.flatnonzero(drop | edge)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i).take(pa.array(chosen)) for i in range(4)), pa.array(new_doc[chosen].astype(np.int32)), pa.array(edge[chosen])],
                names=["h1", "h2", "doc", "line", "new_doc", "open"])

    return decide


def line_keep_bitmaps(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, keep_first: bool = False,
                      id_column: str = "doc_id", text_column: str = "text", long_documents: int | None = None) -> DataFrame:
    """(doc, dropped): per document that loses lines, a compressed bitmap with a 1 for every line to drop.

    A line is compared with white space cut off both ends and A-Z lower-cased; a
    line with nothing left is never dropped.  Lines found in ``min_documents``
    documents or more are dropped everywhere, or with ``keep_first`` everywhere
    but at their first place in the order of the documents' keys.  For lines of
    more than 50 words ``long_documents``, if given, takes the place of ``min_documents``.
    """
    long_documents = long_documents or min_documents
    text = docs.select(_document_key(id_column, text_column).alias("doc"), F.col(text_column).cast("binary").alias("text"))
    # Sampling for the ranges reads its input twice, so the hashes are written first.
    lines = stored(text.mapInArrow(_line_hashes, _LINES), "line-hashes")
    order = ["h1", "h2", "doc", "line"]
    decisions = stored(
        lines.repartitionByRange(*order[:3]).sortWithinPartitions(*order).mapInArrow(_decide(min_documents, long_documents, keep_first), _DECISIONS),
        "line-decisions")
    undecided = decisions.where("open")
    totals = (
        undecided.groupBy("h1", "h2")
        .agg(F.sum("new_doc").alias("documents"), F.min(F.struct("doc", "line")).alias("first"))
        .where(F.col("documents") >= F.when(F.col("h2").bitwiseAND(F.lit(1)) == 1, long_documents).otherwise(min_documents))
    )
    # A line that very many documents share meets its total in several tasks.
    late = undecided.withColumn("salt", F.pmod(F.xxhash64("doc"), F.lit(SALTS)).cast("int")).join(
        totals.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))), ["h1", "h2", "salt"])
    if keep_first:
        late = late.where(F.struct("doc", "line") != F.col("first"))
    dropped = decisions.where(~F.col("open")).select("doc", "line").unionByName(late.select("doc", "line"))
    # A document's own lines are all that meets here.
    return dropped.groupBy("doc").agg(F.collect_set("line").alias("lines")).mapInArrow(_bitmaps, "doc string, dropped binary")


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = []
        for lines in batch.column(1):
            places = lines.values.to_numpy()
            bits = np.zeros(int(places.max()) + 1, np.uint8)
            bits[places] = 1
            packed.append(zlib.compress(np.packbits(bits).tobytes(), 1))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], names=["doc", "dropped"])


def kept_lines(text: bytes | None, bitmap: bytes | None) -> tuple[list[bytes], int]:
    """The lines of a text that its bitmap keeps, and how many there were."""
    lines = (text or b"").split(b"\n")
    if bitmap is None:
        return lines, len(lines)
    bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))
    return [line for k, line in enumerate(lines) if k >= len(bits) or not bits[k]], len(lines)


def _with_bitmaps(docs: DataFrame, columns: list, id_column: str, text_column: str, **rules) -> DataFrame:
    bitmaps = line_keep_bitmaps(docs, id_column=id_column, text_column=text_column, **rules)
    return docs.select(*columns, F.col(text_column).cast("binary").alias("_text"), _document_key(id_column, text_column).alias("doc")).join(
        bitmaps, "doc", "left").drop("doc")


def drop_shared_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, keep_first: bool = True,
                      id_column: str = "doc_id", text_column: str = "text", long_documents: int | None = None) -> DataFrame:
    """``docs`` with shared lines taken out of their texts; every row and column stays.

    A null text stays null, a text that loses all its lines becomes empty.
    ``line_keep_bitmaps`` says which lines are shared.  Repeated rows count as one
    document.  Other columns, whatever their names, are passed on, except that a
    column ``n_chars`` is set to the new length.
    """
    renamed = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))
    at = {name: f"c{i}" for i, name in enumerate(docs.columns)}
    joined = _with_bitmaps(renamed, [c for c in renamed.columns if c != at[text_column]], at[id_column], at[text_column],
                           min_documents=min_documents, keep_first=keep_first, long_documents=long_documents)
    others = [c for c in joined.columns if c not in ("_text", "dropped")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if t.as_py() is None else t.as_py() if not b.is_valid else b"\n".join(kept_lines(t.as_py(), b.as_py())[0])
                     for t, b in zip(batch.column("_text"), batch.column("dropped"))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(texts, pa.binary()).cast(pa.string())], names=[*others, "_text"])

    schema = joined.select(*others).schema.add("_text", "string")
    out = joined.mapInArrow(cut, schema)
    result = [(F.col("_text") if name == text_column else F.col(at[name])).alias(name) for name in docs.columns]
    out = out.select(*result)
    return out.withColumn("n_chars", F.length(text_column).cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def shared_line_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its lines, how many are dropped because ten documents or more share them, and a digest of the rest."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, bitmap in zip(batch.column("_text"), batch.column("dropped")):
                kept, n = kept_lines(text.as_py(), bitmap.as_py())
                rows.append((n, n - len(kept), hashlib.sha256(b"\n".join(kept)).hexdigest()))
            n_lines, n_dropped, digests = zip(*rows) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64()), pa.array(digests, pa.string())],
                names=["doc_id", "n_lines", "n_dropped", "kept_sha256"])

    joined = _with_bitmaps(docs, [F.col("doc_id").cast("long").alias("doc_id")], "doc_id", "text")
    return joined.mapInArrow(digest, "doc_id long, n_lines long, n_dropped long, kept_sha256 string")
