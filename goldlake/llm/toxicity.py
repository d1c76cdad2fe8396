"""Score documents for toxicity with a weighted lexicon that is learned from labels.

Texts are folded first: styled letters, letters of other scripts that look Latin, and
digits and signs written for letters become plain letters; characters without width
vanish, and everything between words becomes one space.
Accents stay, since they tell words of many languages apart.  Entries of
the lexicon are whole words and beginnings of words.  An automaton finds all of
them in one pass over a text; hits inside an exception phrase do not count.  The
total weight, as such and per length, gives the score.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from goldlake.llm.labelled import held_out, labelled_sample
from goldlake.llm.stored import stored

#: Labelled documents to learn from, by label.
SAMPLE_ROWS = {1: 2000, 0: 6000}
#: Lengths of the beginnings of words that may become an entry.
STEM_LETTERS = (4, 5, 6, 7, 8)
#: Entries are at least so much likelier in toxic documents than in others, and explain so many of them.
LEAST_LOG_RATIO = 2.0
LEAST_DOCUMENTS = 3
#: A toxic document is explained once it holds so many entries.
EXPLAINED = 3
#: Candidate entries the search for the lexicon looks at, best first.
CANDIDATES = 20_000

#: Phrases in which an otherwise abusive word is harmless.
EXCEPTIONS = (
    "clown fish", "dumb bell", "dumb waiter", "garbage bag", "garbage can", "garbage collection", "garbage collector",
    "garbage truck", "idiot proof", "killer app", "killer whale", "killer whales", "pathetic fallacy", "sucker punch",
    "trash bag", "trash bin", "trash can", "trash cans",
)

#: Small letters that look like Latin ones: Cyrillic, Greek, Armenian, and further Latin letters.
LOOK_ALIKES = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y", "х": "x",
    "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "ԛ": "q", "ԝ": "w", "һ": "h", "ү": "y", "ѵ": "v", "ӏ": "l",
    "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "η": "n", "ω": "w",
    "օ": "o", "ս": "u", "հ": "h", "ո": "n", "զ": "q", "ց": "g", "յ": "j",
    "ı": "i", "ȷ": "j", "ɑ": "a", "ɡ": "g", "ɩ": "i", "ʋ": "u", "ꞵ": "b",
}
#: Digits written for letters.
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t"}
#: Signs written for letters: a dollar beside a letter or another dollar, an at sign between letters.
DOLLAR = re.compile(r"(?<=[^\W\d])\$+|\$+(?=[^\W\d])")
AT_SIGN = re.compile(r"(?<=[^\W\d])@(?=[^\W\d])")


def small_capitals() -> dict[str, str]:
    """Capitals of the height of small letters, by their Unicode names."""
    named = {f"LATIN LETTER SMALL CAPITAL {c.upper()}": c for c in ascii_lowercase}
    return {chr(c): named[unicodedata.name(chr(c), "")] for c in range(0x250, 0xA800) if unicodedata.name(chr(c), "") in named}


def folding_table() -> dict[int, str]:
    """For ``str.translate``, after lower-casing."""
    without_width = {c: "" for c in range(0x80, 0x10000) if unicodedata.category(chr(c)) == "Cf"}
    letters = LOOK_ALIKES | DIGITS | small_capitals()
    return {c: " " for c in range(128) if not chr(c).isalnum()} | without_width | {ord(a): b for a, b in letters.items()}


def fold(text: str | None, table: dict[int, str]) -> str:
    """Words in plain letters, each between single spaces."""
    text = unicodedata.normalize("NFKC", text or "").lower()
    if "$" in text:
        text = DOLLAR.sub(lambda signs: "s" * len(signs[0]), text)
    if "@" in text:
        text = AT_SIGN.sub("a", text)
    return f" {' '.join(text.translate(table).split())} "


def _entries(folded: str) -> set[str]:
    """What a text could add to the lexicon."""
    words = {w for w in folded.split() if len(w) >= min(STEM_LETTERS)}
    return {f" {w[:n]}" for w in words for n in STEM_LETTERS if len(w) > n} | {f" {w} " for w in words}


def _automaton(lexicon: dict[str, float], exceptions: tuple[str, ...]):
    import ahocorasick

    found = ahocorasick.Automaton()
    for entry, weight in lexicon.items():
        found.add_word(entry, (weight, len(entry)))
    for phrase in exceptions:
        found.add_word(f" {phrase} ", (None, len(phrase) + 2))
    found.make_automaton()
    return found


def hit_weight(folded: str, automaton) -> float:
    """Total weight of the words hit; of several entries that hit one word the heaviest counts."""
    hits: dict[int, float] = {}
    excused: list[tuple[int, int]] = []
    for end, (weight, length) in automaton.iter(folded) if len(automaton) else ():
        start = end - length + 1
        if weight is None:
            excused.append((start, end))
        else:
            hits[start] = max(hits.get(start, 0.0), weight)
    return sum(w for s, w in hits.items() if not any(a <= s < b for a, b in excused))


def _count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table, counts = folding_table(), {0: Counter(), 1: Counter()}
    for batch in batches:
        for text, label in zip(batch.column("text"), batch.column("label").to_pylist()):
            counts[label].update(_entries(fold(text.as_py(), table)))
    entries = [*(counts[0].keys() | counts[1].keys())]
    yield pa.RecordBatch.from_arrays([pa.array(entries, pa.string()), *(pa.array([counts[k][e] for e in entries], pa.int64()) for k in (1, 0))],
                                     names=["entry", "toxic", "clean"])


def learn_lexicon(sample: DataFrame) -> dict[str, float]:
    """Entries and weights that explain the toxic documents of a labelled sample with as few entries as possible.

    The entry that occurs in most toxic documents comes first, then the one that
    occurs in most of those still unexplained, and so on.  Other words of a toxic
    document, which its copies repeat, thus stay out.
    """
    totals = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    ratio = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    candidates = (
        sample.mapInArrow(_count_entries, "entry string, toxic long, clean long")
        .groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .select("entry", "toxic", ratio.alias("weight")).where((F.col("toxic") >= LEAST_DOCUMENTS) & (F.col("weight") >= LEAST_LOG_RATIO))
        .orderBy(F.desc(F.col("toxic") * F.col("weight")), "entry").limit(CANDIDATES).collect()
    )
    weights = {r.entry: r.weight for r in candidates}
    if not weights:
        return {}

    def contained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = folding_table()
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([sorted(_entries(fold(t.as_py(), table)) & weights.keys()) for t in batch.column("text")], pa.list_(pa.string()))], names=["entries"])

    left = [[set(r.entries), 0] for r in sample.where("label = 1").mapInArrow(contained, "entries array<string>").collect()]
    lexicon: dict[str, float] = {}
    while True:
        counts = Counter(e for entries, _ in left for e in entries)
        best = max(counts, key=lambda e: (counts[e] * weights[e], -len(e), e), default=None)
        if best is None or counts[best] < LEAST_DOCUMENTS:
            return lexicon
        lexicon[best] = weights[best]
        left = [[entries - {best}, hits + (best in entries)] for entries, hits in left]
        left = [x for x in left if x[1] < EXPLAINED]


def _features(weight: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """A constant, the total weight, and the weight per thousand characters."""
    return np.stack([np.ones(len(weight)), np.log1p(weight), np.log1p(1000 * weight / (letters + 100))], axis=1)


def fit_scale(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-2, steps: int = 50) -> np.ndarray:
    """Logistic regression by Newton steps with a small ridge, which keeps separable samples finite."""
    beta = np.zeros(features.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(features @ beta, -30, 30)))
        curve = features.T @ (features * (p * (1 - p))[:, None]) + ridge * np.eye(len(beta))
        beta = beta - np.linalg.solve(curve, features.T @ (p - labels) + ridge * beta)
    return beta


def toxicity_scores(docs: DataFrame, labels: DataFrame, exceptions: tuple[str, ...] = EXCEPTIONS) -> DataFrame:
    """``docs`` with one more column, ``score`` from 0 to 1: how likely a reader would mark the text as toxic.

    Learns from at most 8,000 labelled documents outside the held-out fold; then
    every whole text is scored from its characters alone.  Null and empty texts and
    texts without a hit get the score of a text without a hit.  Without labels, or
    with labels of one class only, every score is that class's share (0 if there
    are none).  Repeated rows get equal scores; a column already named ``score``
    is replaced.
    """
    sample = stored(labelled_sample(docs, labels, "toxic", SAMPLE_ROWS).select("text", "label"), "toxic-sample")
    lexicon = learn_lexicon(sample)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, automaton = folding_table(), _automaton(lexicon, exceptions)
        for batch in batches:
            folded = [fold(t.as_py(), table) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [pa.array([hit_weight(t, automaton) for t in folded], pa.float64()), pa.array([len(t) for t in folded], pa.int64()), batch.column("label").cast(pa.int64())],
                names=["weight", "letters", "label"])

    known = sample.mapInArrow(weigh, "weight double, letters long, label long").toPandas()
    beta = fit_scale(_features(known.weight.to_numpy(), known.letters.to_numpy()), known.label.to_numpy()) if known.label.nunique() > 1 else None
    share = float(known.label.mean()) if len(known) else 0.0
    docs = docs.drop("score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, automaton = folding_table(), _automaton(lexicon, exceptions)
        for batch in batches:
            weight, letters = np.zeros(batch.num_rows), np.zeros(batch.num_rows)
            for k, text in enumerate(batch.column("text")):
                folded = fold(text.as_py(), table)
                weight[k], letters[k] = hit_weight(folded, automaton), len(folded)
            scores = np.full(batch.num_rows, share) if beta is None else 1 / (1 + np.exp(-np.clip(_features(weight, letters) @ beta, -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*batch.schema.names, "score"])

    return docs.mapInArrow(score, T.StructType([*docs.schema, T.StructField("score", T.DoubleType())]))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose toxicity score reaches the threshold; see ``toxicity_scores`` for odd rows."""
    text, key = docs.columns.index("text"), docs.columns.index("doc_id")
    renamed = docs.toDF(*("text" if i == text else "doc_id" if i == key else f"c{i}" for i in range(len(docs.columns))))
    return toxicity_scores(renamed, labels).where(F.col("score") < threshold).drop("score").toDF(*docs.columns)


def toxicity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The toxicity score of every document, and whether it lies in the fold that nothing was learned from."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    scored = toxicity_scores(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
