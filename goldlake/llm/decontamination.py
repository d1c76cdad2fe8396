"""Find benchmark passages in training documents with suffix arrays over their words.

Every batch of documents is a shard with a suffix array of its own: the positions
of its words, sorted by the words that follow.  Every suffix of the benchmark
texts is looked up in it by binary search, which gives all places where a window
of benchmark words occurs verbatim; neighbouring hits join into the longest
matches.  Only positions whose next two words also follow each other in the
benchmark enter the array, since no other position can match.
"""

from __future__ import annotations

from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from goldlake.llm.word_arrays import hash_words, separator_table, text_bytes

WINDOW_WORDS = 10
#: Benchmark text looked up in one pass over the documents; a larger benchmark takes several passes.
BLOCK_BYTES = 64 << 20

#: Bytes between words: all of ASCII but digits and letters.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())

_FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("spans", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
    T.StructField("items", T.ArrayType(T.LongType())),
])


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return first.astype(np.uint64) << np.uint64(32) | second


def _keys(words: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort like them."""
    return np.ascontiguousarray(words, ">u4").view(f"S{4 * words.shape[1]}").ravel()


def benchmark_suffixes(items: list[tuple[int | None, str | None]], window: int) -> SimpleNamespace:
    """Every window of a block of benchmark texts: its range of suffix keys, its length and its item."""
    data, offsets = text_bytes(pa.array([text or "" for _, text in items], pa.string()))
    hashes, rows = hash_words(data, offsets, separator_table(SEPARATORS))
    vocabulary, words = np.unique(hashes, return_inverse=True)
    words = np.concatenate([words + 1, np.zeros(window, np.int64)]).astype(np.uint32)  # 0 is any word outside the benchmark
    sizes = np.bincount(rows, minlength=len(items)).astype(np.int64)
    windows = np.where(sizes > 0, np.maximum(1, sizes - window + 1), 0)
    owner = np.repeat(np.arange(len(items)), windows)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows) + np.repeat(np.cumsum(sizes) - sizes, windows)
    lengths = np.minimum(sizes[owner], window)
    inside = np.arange(window) < lengths[:, None]
    taken = np.where(inside, words[place[:, None] + np.arange(window)], np.uint32(0))
    return SimpleNamespace(
        window=window, vocabulary=vocabulary, lengths=lengths,
        item_ids=np.array([-1 if i is None else i for i, _ in items], np.int64)[owner],
        low=_keys(taken), high=_keys(np.where(inside, taken, np.uint32(2**32 - 1))),
        pairs=np.unique(_pair(taken[:, :-1], taken[:, 1:])[inside[:, 1:]]), singles=np.unique(taken[lengths == 1, 0]))


def _isin(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    return wanted[np.minimum(np.searchsorted(wanted, values), len(wanted) - 1)] == values if len(wanted) else np.zeros(len(values), bool)


def shard_matches(text: pa.Array, block: SimpleNamespace) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of each row; and for every match in this shard its row, first word there, and suffix in the block."""
    hashes, rows = hash_words(*text_bytes(text), separator_table(SEPARATORS))
    n_words = np.bincount(rows, minlength=len(text)).astype(np.int64)
    none = np.zeros(0, np.int64)
    if not len(hashes) or not len(block.lengths):
        return n_words, none, none, none
    words = np.minimum(np.searchsorted(block.vocabulary, hashes), len(block.vocabulary) - 1)
    words = np.where(block.vocabulary[words] == hashes, words + 1, 0).astype(np.uint32)
    # A gap after every document keeps matches inside it.
    place = np.arange(len(words)) + rows * block.window
    spread = np.zeros(len(words) + (len(text) + 1) * block.window, np.uint32)
    spread[place] = words
    able = _isin(_pair(words, spread[place + 1]), block.pairs) & (words > 0) | _isin(words, block.singles)
    suffixes = np.flatnonzero(able)
    keys = _keys(spread[place[suffixes][:, None] + np.arange(block.window)])
    order = np.argsort(keys, kind="stable")
    suffix_array, keys = suffixes[order], keys[order]
    low, high = np.searchsorted(keys, block.low, "left"), np.searchsorted(keys, block.high, "right")
    found = np.flatnonzero(high > low)
    counts = (high - low)[found]
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    hits = suffix_array[np.repeat(low[found], counts) + within]
    first_word = np.concatenate([[0], np.cumsum(n_words)])
    return n_words, rows[hits], hits - first_word[rows[hits]], np.repeat(found, counts)


def _merge(starts: np.ndarray, ends: np.ndarray) -> list[dict]:
    """Overlapping spans joined, in order."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    cut = np.flatnonzero(starts[1:] > ends[:-1])
    return [{"start": int(a), "end": int(b)} for a, b in zip(starts[np.concatenate([[0], cut + 1])], ends[np.concatenate([cut, [len(ends) - 1]])])]


def _pass(docs: DataFrame, items: list[tuple[int, str | None]], window: int, text_column: str, keep_text: bool) -> DataFrame:
    """Adds to the column ``found`` what one block of the benchmark matches."""
    block = docs.sparkSession.sparkContext.broadcast(benchmark_suffixes(items, window))
    schema = T.StructType([f for f in docs.schema if keep_text or f.name != text_column])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = block.value
            n_words, rows, starts, suffixes = shard_matches(batch.column(text_column), own)
            found = [{"n_words": int(n), "spans": [], "items": []} if old is None else old
                     for n, old in zip(n_words, batch.column("found").to_pylist())]
            order = np.argsort(rows, kind="stable")
            for part in np.split(order, np.flatnonzero(np.diff(rows[order])) + 1) if len(order) else []:
                old = found[int(rows[part[0]])]
                before = np.array([[s["start"], s["end"]] for s in old["spans"]], np.int64).reshape(-1, 2)
                old["spans"] = _merge(np.concatenate([before[:, 0], starts[part]]), np.concatenate([before[:, 1], starts[part] + own.lengths[suffixes[part]]]))
                old["items"] = sorted({*old["items"], *own.item_ids[suffixes[part]].tolist()})
            columns = [batch.column(f.name) if f.name != "found" else pa.array(found, batch.schema.field("found").type) for f in schema]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.mapInArrow(search, schema)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES,
                      text_column: str = "text", keep_text: bool = False) -> DataFrame:
    """``docs`` with a column ``found``: number of words, spans of words that match, and the items matched.

    Words are runs of digits, letters and non-ASCII characters with A-Z
    lower-cased.  ``window`` consecutive words of an item match verbatim; an item
    with fewer words matches as a whole; an item without words never matches.
    Null and empty texts have no words.  An item with a null id appears as -1.
    Repeated documents and items are all searched.  A column of ``docs`` already
    named ``found`` is replaced.  Nothing is shuffled.
    """
    docs = docs.withColumn("found", F.lit(None).cast(_FOUND))
    block, size = [], 0
    for item in benchmark.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        block.append((item[0], item[1]))
        size += len(item[1] or "")
        if size >= block_bytes:
            docs, block, size = _pass(docs, block, window, text_column, True), [], 0
    return _pass(docs, block, window, text_column, keep_text)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, text_column: str = "text") -> DataFrame:
    """``docs`` without the rows that hold any window of benchmark words; see ``benchmark_matches`` for odd rows."""
    renamed = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))
    text = f"c{docs.columns.index(text_column)}"
    clean = benchmark_matches(renamed, benchmark, window, text_column=text, keep_text=True).where(F.size("found.spans") == 0)
    return clean.drop("found").toDF(*docs.columns)


def contamination_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, and which benchmark items it holds."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = benchmark_matches(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    longest = F.coalesce(F.array_max(F.transform("found.spans", lambda s: s["end"] - s["start"])), F.lit(0).cast("long"))
    items = F.concat_ws(",", F.array_sort(F.transform("found.items", lambda i: i.cast("string"))))
    return found.select(
        "doc_id", F.col("found.n_words").alias("n_words"), hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"), F.sha2(items, 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"), longest.alias("longest_match"), F.col("found.spans").alias("spans"))
