"""Byte-level BPE for a whole corpus: every distinct word is encoded once.

Documents are cut into words, each with the white space before it, in blocks.  A block lists its distinct words and,
for every place of its documents, which of them stands there.  The words of all
blocks meet in one shuffle, are encoded once each and go back to the blocks, whose
documents are put together again by place.  Decoding looks ids up in the table of
token bytes.

A block sends each of its words once, dealt into buckets by their hash and packed, so
no word is more than a small share of what is shuffled.
"""

from __future__ import annotations

import base64
import collections
import itertools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: How a text is split before merging: contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Where a text can be cut without changing its tokens: after a word, before a space or line break.
CUT_PATTERN = r"(?<=\S)(?=[ \n])"
#: Text of one block; a longer document is a block of its own.
BLOCK_CHARACTERS = 12 << 20
BLOCK_BITS = 36
#: Text per bucket of words, of which a task remembers the distinct ones; and the fewest buckets.
BUCKET_BYTES, LEAST_BUCKETS = 16 << 20, 64


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a file of ``base64 id`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def default_ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


_BLOCKS = pa.schema([("block", pa.int64()), ("docs", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("places", pa.binary()),
                     ("lengths", pa.binary()), ("texts", pa.binary())])
_DEALT = pa.schema([("block", pa.int64()), ("bucket", pa.int32()), ("words", pa.binary()), ("lengths", pa.binary()), ("texts", pa.binary())])


def pack(numbers) -> bytes:
    """Non-negative 32-bit numbers, compressed byte by byte."""
    return zstandard.compress(np.ascontiguousarray(np.asarray(numbers, "<u4").view(np.uint8).reshape(-1, 4).T).tobytes())


def unpack(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1).T).view("<u4").ravel()


def pack_words(words: list[bytes]) -> tuple[bytes, bytes]:
    return pack([len(word) for word in words]), zstandard.compress(b"".join(words))


def unpack_words(lengths: bytes, texts: bytes) -> list[bytes]:
    ends, text = np.cumsum(unpack(lengths), dtype=np.int64).tolist(), zstandard.decompress(texts)
    return [text[lo:hi] for lo, hi in zip([0, *ends], ends)]


def _word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block: its documents' ids and sizes in words, the word at every place, and its distinct words.

    A block is named by a hash of its number and content.
    """
    from pyspark import TaskContext

    cut = re.compile(CUT_PATTERN).split
    number = TaskContext.get().partitionId() << BLOCK_BITS
    new_index = lambda: collections.defaultdict(itertools.count().__next__)
    docs, sizes, places, index, held = [], [], [], new_index(), 0

    def block() -> pa.RecordBatch:
        # Frequent words get small numbers, which pack well.
        order = np.concatenate(places)
        rank = np.argsort(-np.bincount(order, minlength=len(index)), kind="stable")
        number_of = np.empty(len(rank), np.uint32)
        number_of[rank] = np.arange(len(rank))
        words = list(index)
        packed = (pack(number_of[order]), *pack_words([words[k].encode() for k in rank]))
        name = xxhash.xxh3_64_intdigest(b"".join([str(number).encode(), *packed])) - 2**63
        row = (name, docs, sizes, *packed)
        return pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(row, _BLOCKS.types)], names=_BLOCKS.names)

    for batch in batches:
        for doc, value in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = value.as_py() or ""
            if docs and held + len(text) > BLOCK_CHARACTERS:
                yield block()
                docs, sizes, places, index, held, number = [], [], [], new_index(), 0, number + 1
            words = cut(text) if text else []
            docs.append(doc)
            sizes.append(len(words))
            places.append(np.fromiter(map(index.__getitem__, words), np.uint32, len(words)))
            held += len(text)
    if docs:
        yield block()


def _deal_words(buckets: int):
    """Deals the words of each block into buckets by their hash; ``words`` holds their numbers in the block."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, *packed in zip(*(batch.column(k).to_pylist() for k in range(3))):
                texts = unpack_words(*packed)
                bucket = np.array([xxhash.xxh3_64_intdigest(text) % buckets for text in texts], np.int64)
                order = np.argsort(bucket, kind="stable")
                starts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
                rows = []
                for part in np.split(order, starts[1:]) if len(order) else []:
                    rows.append((block, int(bucket[part[0]]), pack(np.diff(part, prepend=0)), *pack_words([texts[k] for k in part])))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, _DEALT.types)], names=_DEALT.names)

    return deal


def _encoder(ranks_of):
    """Replaces the words of each bucket by their ids, encoding each distinct one once; rows come by bucket."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        encoder = tiktoken.Encoding("bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks_of.value, special_tokens={})
        current, known = None, {}
        for batch in batches:
            counts, tokens = [], []
            for bucket, *packed in zip(*(batch.column(k).to_pylist() for k in (1, 3, 4))):
                if bucket != current:
                    current, known = bucket, {}
                ids = []
                for word in unpack_words(*packed):
                    if word not in known:
                        known[word] = np.array(encoder.encode_ordinary(word.decode()), "<u4").tobytes()
                    ids.append(known[word])
                counts.append(pack([len(i) // 4 for i in ids]))
                tokens.append(pack(np.frombuffer(b"".join(ids), "<u4")))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(counts, pa.binary()), pa.array(tokens, pa.binary())],
                                             names=["block", "words", "counts", "ids"])

    return encode


def _assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Puts the documents of each block together from the ids of its words."""
    for batch in batches:
        for k in range(batch.num_rows):
            docs, sizes, places, found = (batch.column(i)[k] for i in range(4))
            order, none = unpack(places.as_py()), np.zeros(0, np.int64)
            parts = [(np.cumsum(unpack(p["words"]), dtype=np.int64), unpack(p["counts"]), unpack(p["ids"])) for p in found.as_py() or ()]
            words, counts, ids = (np.concatenate(column) if parts else none for column in (zip(*parts) if parts else [()] * 3))
            length, begin = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
            length[words], begin[words] = counts, np.cumsum(counts, dtype=np.int64) - counts
            if len(order) and not parts:
                raise ValueError("the documents came in another order when they were read again; store them first")
            starts = np.concatenate([[0], np.cumsum(sizes.values.to_numpy())])
            for lo in range(0, len(docs.values), 1024):
                cuts = starts[lo:lo + 1025]
                chosen = order[cuts[0]:cuts[-1]]
                own = length[chosen]
                ends = np.cumsum(own)
                flat = ids[np.arange(own.sum()) + np.repeat(begin[chosen] - ends + own, own)]
                bounds = np.concatenate([[0], ends])[cuts - cuts[0]]
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([docs.values.slice(lo, 1024), lists], names=["doc_id", "ids"])


def encode_documents(docs: DataFrame, ranks_path: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, ids) for every row: the token ids of its whole text, without special tokens.

    ``ranks_path`` names a rank file on the machine that starts the job (default:
    ``byte_bpe_multi_50k.tiktoken`` in ``$TOKENIZER_DIR``).  Null and empty texts
    have no ids.  Null and repeated document ids are kept, each row encoded by
    itself; other columns are not looked at.  No rows give no rows.

    The documents are read twice, for their words and for the places of these, and
    must come in the same order both times, as stored tables do; else the job stops.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path or default_ranks_path()))
    texts = docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string").alias("text"))
    blocks = texts.mapInArrow(_word_blocks, "block long, docs array<long>, sizes array<long>, places binary, lengths binary, texts binary")
    buckets = max(LEAST_BUCKETS, (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES)
    dealt = blocks.select("block", "lengths", "texts").mapInArrow(_deal_words(buckets), "block long, bucket int, words binary, lengths binary, texts binary")
    found = dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_encoder(ranks), "block long, words binary, counts binary, ids binary")
    # What meets here are the distinct words of one block.
    by_block = found.groupBy("block").agg(F.collect_list(F.struct("words", "counts", "ids")).alias("found"))
    return blocks.select("block", "docs", "sizes", "places").join(by_block, "block", "left").select("docs", "sizes", "places", "found").mapInArrow(
        _assemble, "doc_id long, ids array<int>")


def decode_tokens(encoded: DataFrame, ranks_path: str | None = None, ids_column: str = "ids") -> DataFrame:
    """``encoded`` with one more column ``decoded``: the bytes that the ids stand for.

    Null and empty lists give no bytes.  A null id, or one that the rank file does
    not hold, stops the job.  A column already named ``decoded`` is replaced.
    """
    encoded = encoded.drop("decoded")
    tokens = sorted((rank, token) for token, rank in read_ranks(ranks_path or default_ranks_path()).items())
    table = [None] * (tokens[-1][0] + 1)
    for rank, token in tokens:
        table[rank] = token
    # One entry per token of the vocabulary.
    token_bytes = encoded.sparkSession.sparkContext.broadcast(pa.array(table, pa.binary()))
    at = encoded.columns.index(ids_column)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(at)
            found = token_bytes.value.take(lists.flatten())
            if found.null_count:
                raise ValueError("a token id is null or not in the rank file")
            counts = np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
            _, offsets, data = found.buffers()
            places = np.frombuffer(offsets, np.int32)[found.offset:found.offset + len(found) + 1] if len(found) else np.zeros(1, np.int32)
            bounds = places[np.concatenate([[0], np.cumsum(counts)])]
            texts = pa.BinaryArray.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(bounds.astype(np.int32).tobytes()), data or pa.py_buffer(b"")])
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decode, T.StructType([*encoded.schema, T.StructField("decoded", T.BinaryType())]))


def token_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its number of tokens, and digests of the ids and of the text decoded from them."""
    both = decode_tokens(encode_documents(spark.read.parquet(f"{source_dir}/documents.parquet")))
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
