"""Find stretches of text that repeat themselves, such as looping output, and cut them down to one period.

The words of each batch of documents are compressed into a grammar by alternating
two steps until little is left: equal neighbours become one block, then pairs of
unlike neighbours become one symbol.  Equal stretches get equal symbols wherever
they stand, so how far two places agree is read off a few symbols per level, in
both directions.  A run with four periods or more must agree with itself at some
point of a grid whose step is twice its period, and only such places are extended.
"""

from __future__ import annotations

from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldlake.llm.word_arrays import BLANKS, hash_words, mix, text_bytes

#: A run has at least so many words, and so many times its period.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Words whose runs are searched at once; a longer document is searched by itself.
BLOCK_WORDS = 1 << 20
#: The grammar ends at a level with no more symbols than this.
TOP_SYMBOLS = 32

RUNS = "array<struct<start:long,length:long,period:long>>"
#: Told apart from each other, so that a pair of symbols never looks like a block whose length is the second one.
_PAIR, _BLOCK = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_WORD_BYTES = np.arange(256, dtype=np.uint8)
_WORD_BYTES[list(BLANKS)] = 32


def _level(symbols: np.ndarray, starts: np.ndarray) -> SimpleNamespace:
    """Phrases of one level: per direction, where they may be left, what is left of them, and their first symbol below."""
    first = np.flatnonzero(starts)
    size = np.diff(first, append=len(symbols))
    phrase = np.cumsum(starts) - 1
    ahead = (first + size)[phrase] - np.arange(len(symbols))
    behind = np.arange(len(symbols)) - first[phrase] + 1
    return SimpleNamespace(symbols=symbols, phrase=phrase, size=size, first=first, forward=(behind == 1, ahead, first),
                           backward=(ahead == 1, behind, first + size - 1))


def grammar(words: np.ndarray) -> list[SimpleNamespace]:
    """Levels of the run-length grammar of ``words``, whose first and last entries must occur nowhere else."""
    levels, symbols, salt = [], words, 0
    while len(symbols) > TOP_SYMBOLS:
        starts = np.ones(len(symbols), bool)
        if salt % 2 == 0:
            starts[1:] = symbols[1:] != symbols[:-1]
        else:
            # A pair is a left symbol with a right one after it; which is which changes with the level.
            left = mix(symbols + np.uint64(salt)) >> np.uint64(63) == 0
            starts[1:] = left[1:] | ~left[:-1]
        level = _level(symbols, starts)
        level.blocks = salt % 2 == 0
        levels.append(level)
        head = symbols[level.first]
        tail, kind = (level.size.astype(np.uint64), _BLOCK) if level.blocks else (symbols[level.first + level.size - 1], _PAIR)
        symbols = np.where(level.size > 1, mix(mix(head + kind) ^ tail * np.uint64(0xD6E8FEB86659FD93)), head)
        salt += 1
    levels.append(_level(symbols, np.ones(len(symbols), bool)))
    levels[-1].blocks = False
    return levels


def _walk(level: SimpleNamespace, a: np.ndarray, b: np.ndarray, step: int, stop_at_edges: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Moves each pair of places on while their symbols agree, at most to the next place where both enter a phrase."""
    edge, left, _ = level.forward if step > 0 else level.backward
    a, b, agree, moving = a.copy(), b.copy(), np.zeros(len(a), bool), np.arange(len(a))
    while len(moving):
        x, y = a[moving], b[moving]
        if stop_at_edges:
            there = edge[x] & edge[y]
            agree[moving[there]] = True
            moving, x, y = moving[~there], x[~there], y[~there]
        same = level.symbols[x] == level.symbols[y]
        moving, x, y = moving[same], x[same], y[same]
        far = np.minimum(left[x], left[y]) if level.blocks else 1
        a[moving], b[moving] = x + step * far, y + step * far
    return a, b, agree


def common_extension(levels: list[SimpleNamespace], a: np.ndarray, b: np.ndarray, step: int = 1) -> np.ndarray:
    """How many words agree from places ``a`` and ``b`` on, to the right (``step`` 1) or to the left (-1)."""
    begin, waiting, up = a, [], np.arange(len(a))
    for level in levels:
        x, y, agree = _walk(level, a, b, step, level is not levels[-1])
        waiting.append((up[~agree], x[~agree], y[~agree]))
        up, a, b = up[agree], level.phrase[x[agree]], level.phrase[y[agree]]
        if not len(up):
            break
    which = a = b = np.zeros(0, np.int64)
    for k in range(len(waiting) - 1, -1, -1):
        entry = levels[k].forward[2] if step > 0 else levels[k].backward[2]
        own, x, y = waiting[k]
        which, a, b = np.concatenate([which, own]), np.concatenate([entry[a], x]), np.concatenate([entry[b], y])
        a, b, _ = _walk(levels[k], a, b, step, False)
    out = np.zeros(len(begin), np.int64)
    out[which] = (a - begin[which]) * step
    return out


def _grid(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place, period) where a run may be: grid places whose words recur one and two periods later.

    Texts follow each other from the longest to the shortest, so those long enough for a period come first.
    """
    ends, places, periods = np.cumsum(sizes), [], []
    for period in range(1, int(sizes[0]) // LEAST_PERIODS + 1):
        enough = int(np.searchsorted(-sizes, -max(LEAST_WORDS, LEAST_PERIODS * period), side="right"))
        place = np.arange(0, ends[enough - 1] - 2 * period, 2 * period)
        place = place[words[place] == words[place + period]]
        place = place[(words[place] == words[place + 2 * period]) & (words[place + 1] == words[place + period + 1])]
        if len(place):
            places.append(place)
            periods.append(np.full(len(place), period))
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *places]), np.concatenate([none, *periods])


def word_runs(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, length, period) of all runs, in this order, in texts of ``sizes`` words that follow each other in ``words``."""
    none = (np.zeros(0, np.int64),) * 4
    order = np.argsort(-sizes, kind="stable")
    order = order[sizes[order] >= LEAST_WORDS]
    if not len(order):
        return none
    held = sizes[order]
    begins = np.cumsum(held) - held
    text = np.repeat(np.arange(len(held)), held)
    # Words of different texts never agree.
    own = mix(words[np.arange(held.sum()) - begins[text] + (np.cumsum(sizes) - sizes)[order][text]] ^ mix(text.astype(np.uint64) + np.uint64(1)))
    place, period = _grid(own, held)
    if not len(place):
        return none
    # Only texts with such a place enter the grammar.
    used = np.unique(text[place])
    inside = np.zeros(len(held), bool)
    inside[used] = True
    kept = np.flatnonzero(inside[text])
    levels = grammar(np.concatenate([np.array([1], np.uint64), own[kept], np.array([2], np.uint64)]))
    at = np.searchsorted(kept, place) + 1
    ahead = common_extension(levels, at, at + period)
    behind = common_extension(levels, at - 1, at + period - 1, -1)
    start, length = place - behind, behind + ahead + period
    long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    start, length, period = start[long], length[long], period[long]
    # The same stretch also repeats after every multiple of its period.
    by = np.lexsort((period, length, start))
    start, length, period = start[by], length[by], period[by]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[new], length[new], period[new]
    row, start = order[text[start]], start - begins[text[start]]
    by = np.lexsort((period, start, row))
    return row[by], start[by], length[by], period[by]


def _collapse(text: bytes, start: np.ndarray, length: np.ndarray, period: np.ndarray) -> bytes:
    words = text.split()
    keep = np.ones(len(words), bool)
    for lo, size, step in zip(start.tolist(), length.tolist(), period.tolist()):
        keep[lo + step:lo + size] = False
    return b" ".join([words[k] for k in np.flatnonzero(keep)])


def collapse_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: doc_id, ``runs`` (start, length and period in words) and ``collapsed``, the text without the repetitions.

    Words lie between ASCII white space and are numbered from 0.  A run is a longest
    stretch in which words one period apart are equal, for the smallest such period;
    it has at least 6 words and 4 periods.  Of every run only the first period
    stays; the words left are joined by one space.  Runs come by start, then period.

    Null and empty texts have no runs and become empty.  Null and repeated ids are
    kept, each row treated by itself; other columns are not looked at.  No rows give
    no rows.  Nothing is shuffled.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            data, offsets = text_bytes(whole.column(1))
            words, rows = hash_words(data, offsets, _WORD_BYTES)
            sizes = np.bincount(rows, minlength=whole.num_rows).astype(np.int64)
            ends, lo = np.cumsum(sizes), 0
            while lo < whole.num_rows:
                before = int(ends[lo] - sizes[lo])
                hi = max(lo + 1, int(np.searchsorted(ends, before + BLOCK_WORDS, side="right")))
                row, *found = word_runs(words[before:int(ends[hi - 1])], sizes[lo:hi])
                cuts = np.searchsorted(row, np.arange(hi - lo + 1))
                texts = [data[offsets[k]:offsets[k + 1]].tobytes() for k in range(lo, hi)]
                collapsed = [_collapse(t, *(c[a:b] for c in found)) if b > a else b" ".join(t.split()) for t, a, b in zip(texts, cuts, cuts[1:])]
                runs = pa.StructArray.from_arrays([pa.array(c) for c in found], names=["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [whole.column(0).slice(lo, hi - lo), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), runs), pa.array(collapsed, pa.binary()).cast(pa.string())],
                    names=["doc_id", "runs", "collapsed"])
                lo = hi

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string")).mapInArrow(
        search, f"doc_id long, runs {RUNS}, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the one with most periods, and digests of all runs and of the collapsed text."""
    found = collapse_runs(docs)
    # Runs come by start, then period, so the first of equals stays; fractions are compared by cross products.
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda top, r: F.when(r["length"] * top["period"] > top["length"] * r["period"], r).otherwise(top))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    found = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"), F.sha2(listed, 256).alias("runs_sha256"),
                         F.sha2("collapsed", 256).alias("collapsed_sha256"))
    milli = F.expr("1000 * best.length DIV best.period")
    return found.select("doc_id", "n_runs", "best.start", "best.length", "best.period", milli.alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
