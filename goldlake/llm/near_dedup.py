"""Near-duplicate documents by a similarity join along chosen paths of minwise tokens.

Documents with the same set of shingles form one class first.  A class is then
described by 64 minwise tokens.  In each of several independent trees a path picks
one or two of them at every level, at random but alike for all documents, and
continues in the node that carries the picked token's value.  Similar documents
share most tokens and so some node, unrelated ones part within a few levels.  Nodes
with few documents are compared exhaustively; larger ones branch on, and what is
still large after that is linked as a whole.  These links are only candidates:
every group they connect is settled on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldlake.llm.components import connected_components
from goldlake.llm.stored import likely_rows, stored
from goldlake.llm.word_arrays import BLANKS, hash_words, mix, separator_table, text_bytes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TOKENS = 64
#: Independent trees: two documents at the wanted similarity miss each other in all of them about once in a million times.
TREES = 14
#: Levels before the first look at node sizes, and before the second.
LEVELS = 3
#: Share of levels at which a path picks a second token, so that similar documents keep one common path on average.
SECOND_PICK = 0.25
#: Nodes up to this size are compared exhaustively.
SMALL_NODE = 64
#: Distance by which two documents' tokens may fall short of the wanted similarity and still count as candidates.
SLACK = 0.25
#: Text of candidate groups that one task settles at once; larger groups are settled by pairs of blocks.
GROUP_BYTES = 16 << 20


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed shingles of all rows, one row after the other, and the number of each row.

    A shingle is ``size`` consecutive words; a text with fewer words has one, the whole.
    """
    words, rows = hash_words(*text_bytes(column), separator_table(BLANKS))
    counts = np.bincount(rows, minlength=len(column)).astype(np.int64)
    if not len(words):
        return words, counts
    first = np.cumsum(counts) - counts
    value = mix(words + np.uint64(1))
    for k in range(1, size):
        after = np.minimum(np.arange(len(words)) + k, len(words) - 1)
        inside = rows[after] == rows
        inside[len(words) - k:] = False
        value = np.where(inside, mix(value * np.uint64(0x2545F4914F6CDD1D) + words[after]), value)
    starts = np.arange(len(words)) - first[rows] < np.maximum(1, counts - size + 1)[rows]
    value, rows = value[starts], rows[starts]
    counts = np.bincount(rows, minlength=len(column))
    ends = np.cumsum(counts)
    for lo, hi in zip(ends - counts, ends):
        value[lo:hi].sort()
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (rows[1:] != rows[:-1])
    return value[new], np.bincount(rows[new], minlength=len(column)).astype(np.int64)


def _signatures(size: int):
    """Per document: its set as 128 bits, the set's size, and its minwise tokens of one byte each."""
    salts = np.random.default_rng(6).integers(1, 2**63, TOKENS, dtype=np.uint64)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles, counts = shingle_sets(batch.column(1), size)
            full = np.flatnonzero(counts)
            starts = (np.cumsum(counts) - counts)[full]
            sums = np.zeros((2, len(counts)), np.uint64)
            tokens = np.zeros((len(counts), TOKENS), np.uint8)
            if len(full):
                sums[0, full] = np.add.reduceat(shingles, starts)
                sums[1, full] = np.add.reduceat(mix(shingles ^ salts[0]), starts)
                for k, salt in enumerate(salts):
                    least = np.minimum.reduceat((shingles ^ salt) * (salt << np.uint64(1) | np.uint64(1)), starts)
                    tokens[full, k] = mix(least) >> np.uint64(56)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)), pa.array(counts),
                 pa.array([t.tobytes() for t in tokens], pa.binary())],
                names=["doc_id", "s1", "s2", "n_shingles", "tokens"])

    return sign


def _token_matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, TOKENS)


def _branch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follows every path some levels down; the column ``node`` is the path so far."""
    for whole in batches:
        for start in range(0, whole.num_rows, 4096):
            batch = whole.slice(start, 4096)
            tokens, path, row = _token_matrix(batch.column(2)), batch.column(0).to_numpy().view(np.uint64), np.arange(batch.num_rows)
            for _ in range(LEVELS):
                draw = mix(path + np.uint64(0x9E3779B97F4A7C15))
                second = np.flatnonzero((draw >> np.uint64(32)) < np.uint64(int(SECOND_PICK * 2**32)))
                pick = np.concatenate([draw % np.uint64(TOKENS), (draw[second] // np.uint64(TOKENS)) % np.uint64(TOKENS)]).astype(np.int64)
                path, row = np.concatenate([path, path[second]]), np.concatenate([row, row[second]])
                path = mix(path ^ mix(np.uint64(256) * pick.astype(np.uint64) + tokens[row, pick] + np.uint64(1)))
            chosen = pa.array(row)
            yield pa.RecordBatch.from_arrays([pa.array(path.view(np.int64)), batch.column(1).take(chosen)], names=["node", "doc"])


def _smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n points the smallest point that it is connected with."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _compare_nodes(similarity: float):
    """Streams rows sorted by node; links each document to the first one of its node that it resembles, directly or not."""
    enough = (similarity - SLACK) * TOKENS

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in _with_end(batches):
            parts = [part for part in (rest, batch) if part is not None and part.num_rows]
            if not parts:
                continue
            table = pa.Table.from_batches(parts).combine_chunks()
            node = table.column("node").to_numpy()
            done = int(np.searchsorted(node, node[-1])) if batch is not None else len(node)
            rest = table.slice(done).to_batches()[0] if done < len(node) else None
            if not done:
                continue
            table, node = table.slice(0, done), node[:done]
            doc, tokens = table.column("doc").to_numpy(), _token_matrix(table.column("tokens"))
            a, b = [], []
            for step in range(1, SMALL_NODE):
                pairs = np.flatnonzero(node[step:] == node[:-step])
                if not len(pairs):
                    break
                for part in np.array_split(pairs, len(pairs) // 100_000 + 1):
                    alike = part[(tokens[part] == tokens[part + step]).sum(axis=1) >= enough]
                    a.append(alike)
                    b.append(alike + step)
            if a:
                label = _smallest_linked(done, np.concatenate(a), np.concatenate(b))
                linked = np.flatnonzero(label != np.arange(done))
                pairs = np.unique(np.stack([doc[linked], doc[label[linked]]]), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])

    return compare


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def candidate_links(classes: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) that connect all documents whose minwise tokens suggest the wanted similarity, and some more."""
    paths = classes.select(F.explode(F.sequence(F.lit(1).cast("long"), F.lit(TREES).cast("long"))).alias("node"), "doc", "tokens")
    links = []
    for _ in range(2):
        # Most nodes hold one document; tokens travel only with the others.
        nodes = stored(paths.mapInArrow(_branch, "node long, doc long"), "near-nodes")
        sizes = nodes.groupBy("node").agg(F.count("*").alias("size"), F.min("doc").alias("least")).where("size > 1")
        shared = nodes.join(sizes, "node")
        small = shared.where(F.col("size") <= SMALL_NODE).select("node", "doc").join(classes, "doc")
        links.append(small.select("node", "doc", "tokens").repartition("node").sortWithinPartitions("node")
                     .mapInArrow(_compare_nodes(similarity), "a long, b long"))
        large = stored(shared.where(F.col("size") > SMALL_NODE).select("node", "doc", "least"), "near-large-nodes")
        if large.isEmpty():
            break
        paths = large.join(classes, "doc").select("node", "doc", "tokens")
    else:
        links.append(large.select(F.col("doc").alias("a"), F.col("least").alias("b")))
    return reduce(DataFrame.unionByName, links)


def _linked(own: np.ndarray, shingles: np.ndarray, counts: np.ndarray, similarity: float) -> np.ndarray:
    """Which of the sets in ``shingles`` are similar to the sorted set ``own``."""
    place = np.minimum(np.searchsorted(own, shingles), len(own) - 1)
    common = np.add.reduceat((own[place] == shingles).astype(np.int64), np.cumsum(counts) - counts)
    percent = round(similarity * 100)
    return 100 * common >= percent * (len(own) + counts - common)


def exact_groups(shingles: np.ndarray, counts: np.ndarray, similarity: float) -> np.ndarray:
    """For each set the first set that it is connected with by links of the wanted similarity.

    Every set that a group gains is compared with all sets that have no group yet,
    so no link between groups is missed, and copies are not compared with each other.
    """
    ends = np.cumsum(counts)
    sets = [shingles[e - c:e] for e, c in zip(ends, counts)]
    label = np.full(len(counts), -1)
    left = np.arange(len(counts))
    flat, sizes = shingles, counts
    while len(left):
        queue = [left[0]]
        name = label[left[0]] = left[0]
        flat, sizes, left = flat[sizes[0]:], sizes[1:], left[1:]
        while queue and len(left):
            found = _linked(sets[queue.pop()], flat, sizes, similarity)
            if found.any():
                label[left[found]] = name
                queue += left[found].tolist()
                flat, sizes, left = flat[np.repeat(~found, sizes)], sizes[~found], left[~found]
    return label


def _settle(size: int, similarity: float):
    """Streams the texts of candidate groups, sorted by group; names each document's true group."""

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []
        for batch in _with_end(batches):
            if batch is not None and batch.num_rows:
                group = batch.column("component").to_numpy()
                if rest and group[0] == group[-1] == rest[-1].column("component")[0].as_py():
                    rest.append(batch)
                    continue
            elif batch is not None or not rest:
                continue
            table = pa.Table.from_batches([*rest, *([batch] if batch is not None else [])]).combine_chunks()
            group = table.column("component").to_numpy()
            done = int(np.searchsorted(group, group[-1])) if batch is not None else len(group)
            rest = table.slice(done).to_batches()
            cuts = [0, *(np.flatnonzero(np.diff(group[:done])) + 1), done] if done else [0]
            doc = table.column("doc").to_numpy()
            roots = []
            for lo, hi in zip(cuts, cuts[1:]):
                roots.append(doc[lo:hi][exact_groups(*shingle_sets(table.column("text").slice(lo, hi - lo).combine_chunks(), size), similarity)])
            if roots:
                yield pa.RecordBatch.from_arrays([pa.array(doc[:done]), pa.array(np.concatenate(roots))], names=["a", "b"])

    return settle


def _group_links(texts: DataFrame, size: int, similarity: float) -> DataFrame:
    """Links (a, b) from each document to the first one of its true group, among texts with the same ``component``."""
    return texts.select("component", "doc", "text").repartition("component").sortWithinPartitions("component", "doc").mapInArrow(
        _settle(size, similarity), "a long, b long")


def _block_pairs(texts: DataFrame, group_bytes: int) -> DataFrame:
    """Deals the groups too large for one task into blocks; every two blocks of a group become a component of their own.

    So any two documents of a group meet in some task, and no task holds much more than ``group_bytes``.
    """
    blocks = F.ceil(2 * F.col("bytes") / group_bytes)
    own = texts.withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64("doc"), "blocks"))
    paired = own.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).where("own != other")
    return paired.select(F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("component"), "doc", "text")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: float = SIMILARITY,
                          id_column: str = "doc_id", text_column: str = "text", group_bytes: int = GROUP_BYTES) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (smallest id in its group) and kept (is it that one).

    Texts are split at white space with A-Z lower-cased.  Two documents are linked
    if their shingle sets have a Jaccard similarity of ``similarity`` or more, and
    groups are all that links connect.  Null texts and texts without words have no
    shingles and stay by themselves.  A row with a null id is in no group, has a
    null component and is kept.  Rows that share an id count as linked.
    """
    own = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
    signed = stored(own.select("doc_id", "text").mapInArrow(
        _signatures(shingle_words), "doc_id long, s1 long, s2 long, n_shingles long, tokens binary"), "near-signatures")
    same = ["s1", "s2", "n_shingles"]
    compared = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = stored(compared.groupBy(*same).agg(F.min("doc_id").alias("doc"), F.min_by("tokens", "doc_id").alias("tokens")), "near-classes")

    groups = connected_components(candidate_links(classes.select("doc", "tokens"), similarity)).withColumnRenamed("node", "doc")
    texts = own.withColumnRenamed("doc_id", "doc").where(F.length("text") > 0)
    texts = stored(likely_rows(texts, groups, "doc").join(groups, "doc"), "near-texts")
    sizes = texts.groupBy("component").agg(F.sum(F.length("text")).alias("bytes")).where(F.col("bytes") > group_bytes)
    large = texts.join(sizes, "component")
    roots = _group_links(texts.join(sizes, "component", "left_anti"), shingle_words, similarity)
    if not large.isEmpty():
        linked = connected_components(_group_links(_block_pairs(large, group_bytes), shingle_words, similarity))
        roots = roots.unionByName(linked.select(F.col("node").alias("a"), F.col("component").alias("b")))
    roots = roots.groupBy(F.col("a").alias("doc")).agg(F.min("b").alias("root"))

    named = classes.join(roots, "doc", "left").select(*same, F.coalesce("root", "doc").alias("root"))
    return signed.drop("tokens").join(named, same, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id")).alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: float = SIMILARITY,
                         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id; see ``near_duplicate_groups``."""
    groups = near_duplicate_groups(docs, shingle_words, similarity, id_column, text_column)
    copies = groups.where(~F.col("kept")).select(F.col("doc_id").alias("_copy")).distinct()
    return docs.join(copies, docs[id_column].cast("long") == F.col("_copy"), "left_anti")


def near_duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of every document, on pairs of words."""
    return near_duplicate_groups(spark.read.parquet(f"{source_dir}/documents.parquet"), shingle_words=2)
