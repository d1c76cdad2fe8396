"""Find secrets in texts: fixed patterns, and random-looking strings told apart by two Markov models.

One model holds how characters follow each other in random strings, the other in
ordinary words, numbers and identifiers.  A long token is a secret if the first
explains it better by a clear margin.  Signs that join the parts of paths, dates and
names count for neither.  Everything runs as Spark expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: (kind, pattern, group that must be long enough, its least length), in the order in which equal starts are listed.
BASE_RULES = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
)
#: A quick test that every text with a valid match passes.
QUICK_TESTS = {"assign": r"(?i)password|passwd|secret|token|api_?key", "access": "AKIA[A-Z0-9]{16}", "hex": "[0-9a-f]{24}"}

TOKEN_CHARACTERS = "A-Za-z0-9+/_=-"
TOKEN_LENGTH = 20
#: Least log-likelihood ratio, in nats, for a token to count as random.
MARGIN = 12.0
#: Documents whose words are the samples of ordinary strings; each also gives one random string.
SAMPLE_DOCUMENTS = 2_000

#: How many sightings of a character weigh as much as what usually follows characters of its kind.
LEAN = 20.0
#: Share of characters that follow only the kind of the one before, so that no single unseen pair decides.
LOOSE = 0.2

#: Character codes covered by the models, from "+" to "z".
FIRST_CODE, CODES = 43, 80


def matches(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Spans (start, end, kind, order) of the leftmost non-overlapping matches whose group is long enough."""
    whole, own = (F.regexp_extract_all(text, F.lit(pattern), F.lit(g)) for g in (0, group))
    gaps = F.split(text, pattern, -1)
    order = [r[0] for r in BASE_RULES].index(kind) if kind in [r[0] for r in BASE_RULES] else len(BASE_RULES)
    parts = F.arrays_zip(whole.alias("whole"), own.alias("own"), F.slice(gaps, 1, F.size(whole)).alias("gap"))
    parts = F.transform(parts, lambda p: F.struct(F.length(p["gap"]).alias("gap"), F.length(p["whole"]).alias("long"), F.length(p["own"]).alias("own")))
    none = F.array().cast("array<struct<start:int,end:int,order:int,kind:string>>")

    def step(state: Column, p: Column) -> Column:
        start = state["at"] + p["gap"]
        end = start + p["long"]
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(order).alias("order"), F.lit(kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(p["own"] >= least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda state: state["spans"])


def _pairs(token: Column) -> Column:
    """Numbers of the character pairs of a token."""
    code = lambda i: F.ascii(F.substring(token, i, F.lit(1))) - FIRST_CODE
    return F.transform(F.sequence(F.lit(1), F.length(token) - 1), lambda i: code(i) * CODES + code(i + 1))


def pair_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each character pair, from samples (token, is_secret).

    Each model gives the chance of the second character after the first.  Where it
    has seen the first character seldom, it leans on how often small letters,
    capitals and digits follow each other, and on how common the second is among
    its kind.  Pairs with any other character have ratio 0.  Tokens shorter than two
    characters, null tokens and null labels teach nothing.
    """
    counted = (
        samples.where(F.col("token").rlike(f"^[{TOKEN_CHARACTERS}]{{2,}}$") & F.col("is_secret").isNotNull())
        .select("is_secret", F.explode(_pairs(F.col("token"))).alias("pair")).groupBy("is_secret", "pair").count().collect()
    )
    kinds = {chr(FIRST_CODE + i): i for i in range(CODES)}
    kinds = [{i for c, i in kinds.items() if test(c)} for test in (str.islower, str.isupper, str.isdigit)]
    ratios = [0.0] * (CODES * CODES)
    for secret, sign in ((True, 1), (False, -1)):
        seen = [0] * (CODES * CODES)
        for row in counted:
            if row.is_secret == secret:
                seen[row.pair] = row["count"]
        for first_kind in kinds:
            follow = [0.5 + sum(seen[a * CODES + b] for a in first_kind for b in kind) for kind in kinds]
            for kind, share in zip(kinds, follow):
                common = {b: 0.5 + sum(seen[a * CODES + b] for own in kinds for a in own) for b in kind}
                for a in first_kind:
                    after = sum(seen[a * CODES + b] for own in kinds for b in own)
                    for b in kind:
                        kindly = share / sum(follow)
                        learned = (seen[a * CODES + b] + LEAN * kindly * common[b] / sum(common.values())) / (after + LEAN)
                        ratios[a * CODES + b] += sign * math.log((1 - LOOSE) * learned + LOOSE * kindly / len(kind))
    return [round(ratio, 4) for ratio in ratios]


def random_spans(text: Column, ratios: list[float], margin: float = MARGIN) -> Column:
    """Spans of long tokens that the model of random strings explains better by the margin."""
    table = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<double>")
    pattern = f"[{TOKEN_CHARACTERS}]{{{TOKEN_LENGTH},}}"
    found = matches(text, "random", pattern, 0, TOKEN_LENGTH)
    score = lambda s: F.aggregate(_pairs(F.substring(text, s["start"] + 1, s["end"] - s["start"])), F.lit(0.0), lambda total, pair: total + F.get(table, pair))
    return F.when(text.rlike(pattern), F.filter(found, lambda s: score(s) >= margin))


def find_secrets(docs: DataFrame, samples: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with one more column ``secrets``: all spans (start, end, order, kind), sorted by start, then kind.

    Positions count code points; the end is exclusive.  Spans of the fixed patterns
    always stay; a random-looking token is added where none of them lies.  Null and
    empty texts have no spans.  Repeated rows are treated alike and other columns
    are passed on; one already named ``secrets`` is replaced.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    none = F.array().cast("array<struct<start:int,end:int,order:int,kind:string>>")
    base = F.concat(*(F.coalesce(F.when(text.rlike(QUICK_TESTS[kind]), matches(text, kind, *rule)), none) for kind, *rule in BASE_RULES))
    found = docs.withColumn("_base", base).withColumn("_random", F.coalesce(random_spans(text, pair_ratios(samples)), none))
    free = F.filter("_random", lambda r: ~F.exists("_base", lambda b: (b["start"] < r["end"]) & (r["start"] < b["end"])))
    return found.withColumn("secrets", F.array_sort(F.concat("_base", free))).drop("_base", "_random")


def labelled_strings(docs: DataFrame, rows: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Samples (token, is_secret): strings of some documents and their ids, and random strings made from these ids.

    Takes the ids with the smallest hash, and the texts of all rows with those ids.
    Strings long enough to be judged are left out, since they may be secrets themselves.
    Words also count as written in names: in capitals, and run together with capitals between them.
    """
    # Only ids are sorted; there are at most ``rows`` of them left to broadcast.
    chosen = docs.where("doc_id IS NOT NULL").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    digest = F.base64(F.unhex(F.sha2(F.col("doc_id").cast("string"), 256)))
    random = chosen.select(F.explode(F.array(digest, F.upper(F.substring(digest, 1, 24)))).alias("token"), F.lit(True).alias("is_secret"))
    some = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    strings = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(f"[{TOKEN_CHARACTERS}]{{2,}}"), F.lit(0))
    strings = F.filter(strings, lambda token: F.length(token) < TOKEN_LENGTH)
    some = some.select(strings.alias("strings"), F.col("doc_id").cast("string").alias("number"))
    words = F.filter("strings", lambda token: token.rlike("^[A-Za-z]+$"))
    joined = lambda word, k: F.concat(F.lower(word), F.initcap(F.get("words", k + 1)))
    some = some.withColumn("words", words)
    named = F.concat(F.transform("words", F.upper), F.transform("words", joined))
    ordinary = some.select(F.explode(F.concat("strings", F.array("number"), named)).alias("token"), F.lit(False).alias("is_secret"))
    return random.unionByName(ordinary)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: secrets by kind, a digest of those that fixed patterns find, and all spans."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs, labelled_strings(docs)).select("doc_id", "secrets")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind, *_ in BASE_RULES),
        F.sha2(_listed(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))
