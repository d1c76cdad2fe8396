"""Mine fixed phrases of two to four words, by language, from sorted streams of phrase counts.

Phrases are first counted by their hashes, one length after the other.  A phrase can
only be frequent if both phrases inside it that are one word shorter are, so most
places drop out before anything is shuffled.  Only what may be frequent is then
counted by its words.  These counts form two streams, one sorted by how
phrases begin and one by how they end.  Merge joins walk them side by side with the
candidates: the first gives the counts of their left parts and right extensions,
the second those of their right parts and left extensions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from goldlake.llm.stored import stored
from goldlake.llm.word_arrays import hash_words, mix, separator_table, text_bytes

LONGEST, LEAST_COUNT = 4, 30
#: A phrase is part of a longer one if that has at least this share of its count, in percent.
PART_PERCENT = 80
PHRASES_PER_LANGUAGE = 2_000
#: Text whose phrases are counted before they are shuffled.
BLOCK_BYTES = 4 << 20
#: Phrases written out at a time.
BATCH_ROWS = 1 << 16
#: Bits that mark frequent phrases, 16 MB: the more phrases share a bit, the more rare ones are counted for nothing.
MARK_BITS = 1 << 27
BITMAP_BITS = 1 << 15
#: Tasks over which phrases that begin or end with the same word are spread.
SALTS = 16

BREAKS, BLANKS = b".,;:!?\n\x0b\x0c\r", b" \t"
def _place_hashes(lang: pa.Array, text: pa.Array) -> tuple[np.ndarray, ...]:
    """Bytes of all texts, and per word its hash within its language, its piece, its row, and its first and last byte."""
    data, offsets = text_bytes(text)
    table = separator_table(BREAKS + BLANKS)
    breaks = np.zeros(256, bool)
    breaks[list(BREAKS)] = True
    pieces = np.union1d(offsets, np.flatnonzero(breaks[data]) + 1)
    words, piece, begin, end = hash_words(data, pieces, table, places=True)
    row = np.searchsorted(offsets, begin, side="right") - 1
    names = lang.dictionary_encode()
    own = np.array([xxhash.xxh3_64_intdigest(name) for name in names.dictionary.to_pylist()], np.uint64)
    return data, mix(words ^ own[names.indices.to_numpy()][row]), piece, row, begin, end


def _phrase_places(words: np.ndarray, piece: np.ndarray, size: int) -> np.ndarray:
    """First words of all phrases of ``size`` words that lie in one piece."""
    place = np.arange(max(0, len(words) - size + 1))
    return place[piece[place] == piece[place + size - 1]]


def _count_hashes(size: int, marks_of):
    """Counts the phrases of ``size`` words in each block by their hashes, and with ``size`` 1 all words of each language.

    ``marks_of`` holds the marks of all frequent phrases that are shorter.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _blocks(batches):
            lang, text = (table.column(i).combine_chunks() for i in (0, 1))
            _, words, piece, row, _, _ = _place_hashes(lang, text)
            place = _phrase_places(words, piece, size)
            if size > 1 and len(place):
                frequent = _marked(marks_of.value, phrase_hash(words, np.arange(len(words) - size + 2), size - 1))
                place = place[frequent[place] & frequent[place + 1]]
            marks, counts = np.unique(phrase_hash(words, place, size), return_counts=True)
            for lo in range(0, len(marks), BATCH_ROWS):
                part = slice(lo, lo + BATCH_ROWS)
                yield pa.RecordBatch.from_arrays(
                    [pa.nulls(len(marks[part]), pa.string()), pa.array(marks[part].view(np.int64)), pa.array(counts[part])], names=["lang", "mark", "count"])
            if size == 1:
                totals = pa.table({"lang": lang, "count": np.bincount(row, minlength=len(lang))}).group_by("lang").aggregate([("count", "sum")])
                yield pa.RecordBatch.from_arrays(
                    [totals["lang"].combine_chunks(), pa.nulls(len(totals), pa.int64()), totals["count_sum"].combine_chunks()], names=["lang", "mark", "count"])

    return count


def _count_phrases(longest: int, marks_of):
    """Counts all marked phrases of up to ``longest`` words in each block."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _blocks(batches):
            lang, text = (table.column(i).combine_chunks() for i in (0, 1))
            data, words, piece, row, begin, end = _place_hashes(lang, text)
            raw = data.tobytes()
            for size in range(1, longest + 1):
                place = _phrase_places(words, piece, size)
                marks = phrase_hash(words, place, size)
                frequent = _marked(marks_of.value, marks)
                _, first, counts = np.unique(marks[frequent], return_index=True, return_counts=True)
                place = place[frequent][first]
                for lo in range(0, len(place), BATCH_ROWS):
                    part = place[lo:lo + BATCH_ROWS]
                    phrases = [b" ".join(raw[a:b].split()).lower() for a, b in zip(begin[part].tolist(), end[part + size - 1].tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [lang.take(pa.array(row[part])), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(np.full(len(part), size, np.int32)),
                         pa.array(counts[lo:lo + BATCH_ROWS])],
                        names=["lang", "phrase", "size", "count"])

    return count


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches put together to blocks of text, or cut down to them."""
    held, size = [], 0
    for whole in batches:
        lengths = np.cumsum(pc.fill_null(pc.binary_length(whole.column(1)), 0).to_numpy().astype(np.int64))
        lo = 0
        while lo < whole.num_rows:
            hi = max(lo + 1, int(np.searchsorted(lengths, (lengths[lo - 1] if lo else 0) + BLOCK_BYTES - size, side="right")))
            held.append(whole.slice(lo, hi - lo))
            size += int(lengths[hi - 1] - (lengths[lo - 1] if lo else 0))
            if size >= BLOCK_BYTES or hi < whole.num_rows:
                yield pa.Table.from_batches(held)
                held, size = [], 0
            lo = hi
    if held:
        yield pa.Table.from_batches(held)


def phrase_hash(words: np.ndarray, place: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the phrases of ``size`` words that begin at each place."""
    value = words[place]
    for k in range(1, size):
        value = mix(value * np.uint64(0x2545F4914F6CDD1D) + words[place + k])
    return value


def _marked(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes % np.uint64(MARK_BITS)
    return marks[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 > 0


def _add_marks(marks: np.ndarray, frequent: DataFrame) -> None:
    """Sets the bits of frequent phrases, put together by Spark; their number is fixed."""
    bit = F.col("mark").bitwiseAND(F.lit(MARK_BITS - 1))
    parts = frequent.groupBy(F.shiftright(bit, 15).alias("part")).agg(F.bitmap_construct_agg(bit.bitwiseAND(F.lit(BITMAP_BITS - 1))).alias("bits"))
    for part, bits in parts.toLocalIterator():
        marks[part * BITMAP_BITS // 8:(part + 1) * BITMAP_BITS // 8] |= np.frombuffer(bits, np.uint8)


def phrase_counts(docs: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT, lang_column: str = "lang",
                  text_column: str = "text") -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, size, count) of all phrases of up to ``longest`` words found ``least`` times or more, and (lang, n) words in all.

    A-Z are lower-cased.  Texts are cut into pieces at ``. , ; : ! ?`` and line
    breaks, and pieces into words at spaces and tabs; every place counts, also
    overlapping ones, but no phrase goes beyond its piece.  Null texts are empty, a
    null language is ``und``.  Repeated rows all count.  No rows give no phrases.
    """
    texts = docs.select(F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang"), F.col(text_column).cast("string").alias("text"))
    marks, shared = np.zeros(MARK_BITS // 8, np.uint8), None
    for size in range(1, longest + 1):
        counted = texts.mapInArrow(_count_hashes(size, shared), "lang string, mark long, count long").groupBy("lang", "mark").agg(F.sum("count").alias("count"))
        level = stored(counted.where((F.col("count") >= least) | F.col("lang").isNotNull()), "phrase-marks")
        if size == 1:
            totals = level.where("lang IS NOT NULL").select("lang", F.col("count").alias("n"))
        _add_marks(marks, level.where("mark IS NOT NULL"))
        if shared is not None:
            shared.unpersist()
        shared = docs.sparkSession.sparkContext.broadcast(marks)
    counted = texts.mapInArrow(_count_phrases(longest, shared), "lang string, phrase string, size int, count long")
    counts = counted.groupBy("lang", "phrase", "size").agg(F.sum("count").alias("count")).where(F.col("count") >= least)
    return stored(counts, "phrase-counts"), totals


def _salted(part: Column, by: Column) -> Column:
    """Spreads what shares a single word over several tasks; longer parts are shared by few."""
    return F.when(part.contains(" "), 0).otherwise(F.pmod(F.xxhash64(by), F.lit(SALTS)).cast("int"))


def collocations(docs: DataFrame, top: int = PHRASES_PER_LANGUAGE, least: int = LEAST_COUNT) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    ``a`` counts the phrase.  Cut after any of its words it has a left part found
    ``l`` times and a right part found ``r`` times; the cut with the lowest score
    ``2000000 * a / (l + r)``, rounded down, counts, of equal ones the first.
    Phrases that mostly occur inside a longer one are left out.  ``phrase_counts``
    says what counts as a phrase and what becomes of odd rows.
    """
    counts, totals = phrase_counts(docs, least=least)
    # Every salt of a single word, since its phrases are spread over all of them.
    salts = F.when(F.col("size") == 1, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    stream = counts.withColumn("salt", F.explode(salts))
    begins = stream.select("lang", F.col("phrase").alias("left"), "salt", F.col("count").alias("l"))
    ends = stream.select("lang", F.col("phrase").alias("right"), "salt", F.col("count").alias("r"))

    words = F.split("phrase", " ")
    joined = lambda start, size: F.array_join(F.slice(words, start, size), " ")
    cuts = counts.where("size > 1").select("lang", "phrase", "size", F.col("count").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.select("*", joined(F.lit(1), F.col("cut")).alias("left"), joined(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("right"))
    cuts = cuts.withColumn("salt", _salted(F.col("left"), F.col("phrase"))).hint("merge").join(begins, ["lang", "left", "salt"])
    cuts = cuts.withColumn("salt", _salted(F.col("right"), F.col("phrase"))).hint("merge").join(ends, ["lang", "right", "salt"])
    # (l + r) stays far below 2^63, the product may not.
    score = F.expr("CAST(CAST(2000000 AS DECIMAL(7,0)) * CAST(a AS DECIMAL(20,0)) DIV CAST(l + r AS DECIMAL(20,0)) AS BIGINT)")
    lowest = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("low"))

    # Whatever holds a phrase holds it with one more word, at its right or at its left, at least as often.
    longer = counts.where("size > 2")
    longer = longer.select("lang", F.explode(F.array(joined(F.lit(1), F.col("size") - 1), joined(F.lit(2), F.col("size") - 1))).alias("phrase"), "count")
    longer = longer.groupBy("lang", "phrase").agg(F.max("count").alias("inside"))
    whole = lowest.hint("merge").join(longer, ["lang", "phrase"], "left").where(f"inside IS NULL OR 100 * inside < {PART_PERCENT} * a")

    order = Window.partitionBy("lang").orderBy(F.desc("low.score"), F.desc("a"), "phrase")
    best = whole.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    # One row per language.
    return best.join(F.broadcast(totals), "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "low.l", "low.r", "n", "low.score")


def collocation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language in the documents."""
    return collocations(spark.read.parquet(f"{source_dir}/documents.parquet"))
