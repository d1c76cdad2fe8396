"""Pack tokenised documents into training sequences with sum-of-squares placement.

A document longer than a sequence first fills whole sequences.  Its rest goes to
the fill level that keeps the sum of squared counts of partly filled sequences
smallest, looked up in an array that counts open sequences per level.  Such
placement keeps many different gaps open, so most rests find a gap that fits.
What stays open is closed by cutting pieces to fill the gaps exactly.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEQUENCE_TOKENS = 2048
#: Open sequences a task holds before it closes them by cutting: bounds memory at 8 KB each.
OPEN_SEQUENCES = 2048
END_OF_DOCUMENT = 1
#: Special tokens of the vocabulary, which texts may hold as plain strings.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
SEQUENCE_BITS = 36

#: How byte-level BPE splits a text before merging: contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
    "sequence_tokens long"
)


class SequencePacker:
    """Places the token arrays of one task into sequences; ``done`` collects finished ones."""

    def __init__(self, capacity: int = SEQUENCE_TOKENS, open_limit: int = OPEN_SEQUENCES):
        self.capacity, self.open_limit = capacity, open_limit
        self.counts = np.zeros(capacity + 1, np.int64)
        self.levels: dict[int, list[list]] = {}
        self.open = 0
        self.done: list[list] = []

    def add(self, doc: int, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.capacity
        for start in range(0, whole, self.capacity):
            self.done.append([(doc, start, ids[start:start + self.capacity])])
        if whole < len(ids):
            self._place((doc, whole, ids[whole:]))
        if self.open > self.open_limit:
            self._close_by_cutting()

    def _place(self, piece: tuple) -> None:
        size, counts = len(piece[2]), self.counts
        # Change of the sum of squares for each fill level from 0 (a new sequence) to the one that becomes full.
        change = 2 * (counts[size:] - counts[:len(counts) - size]) + 2
        change[0] = 2 * counts[size] + 1
        change[-1] = 1 - 2 * counts[self.capacity - size]
        usable = counts[:len(counts) - size] > 0
        usable[0] = True
        options = np.flatnonzero(usable)
        level = int(options[::-1][np.argmin(change[options[::-1]])])
        sequence = self._take(level) if level else []
        sequence.append(piece)
        self._put(sequence, level + size)

    def _take(self, level: int) -> list:
        self.counts[level] -= 1
        self.open -= 1
        return self.levels[level].pop()

    def _put(self, sequence: list, level: int) -> None:
        if level == self.capacity:
            self.done.append(sequence)
        elif level:
            self.levels.setdefault(level, []).append(sequence)
            self.counts[level] += 1
            self.open += 1

    def _close_by_cutting(self) -> None:
        """Fill the fullest sequences with cut pieces of the emptiest, until at most one stays open."""
        waiting = [(level, s) for level in sorted(self.levels) for s in self.levels[level]]
        self.levels, self.open = {}, 0
        self.counts[:] = 0
        low, high = 0, len(waiting) - 1
        while low < high:
            (fill, taker), gap = waiting[high], self.capacity - waiting[high][0]
            level, giver = waiting[low]
            while gap and giver:
                doc, start, ids = giver.pop()
                take = min(gap, len(ids))
                taker.append((doc, start + len(ids) - take, ids[len(ids) - take:]))
                if take < len(ids):
                    giver.append((doc, start, ids[:len(ids) - take]))
                gap, level, fill = gap - take, level - take, fill + take
            waiting[low], waiting[high] = (level, giver), (fill, taker)
            if not giver:
                low += 1
            if not gap:
                self.done.append(taker)
                high -= 1
        if low == high:
            self._put(waiting[low][1], waiting[low][0])

    def finish(self) -> None:
        """Close everything; the last sequence is cut into powers of two, which need no padding."""
        self._close_by_cutting()
        pieces = [p for sequences in self.levels.values() for s in sequences for p in s]
        self.levels = {}
        rest = sum(len(p[2]) for p in pieces)
        while rest:
            room = 1 << (rest.bit_length() - 1)
            sequence, rest = [], rest - room
            while room:
                doc, start, ids = pieces.pop()
                sequence.append((doc, start, ids[:room]))
                if len(ids) > room:
                    pieces.append((doc, start + room, ids[room:]))
                room -= len(sequence[-1][2])
            self.done.append(sequence)


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte-level BPE ranks from a file of ``base64 rank`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def pack_documents(docs: DataFrame, ranks_path: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece of a document, with its place in a sequence of at most 2048 tokens.

    ``ranks_path`` names a byte-level BPE rank file on the machine that starts the
    job (default: ``byte_bpe_50k.tiktoken`` in ``$TOKENIZER_DIR``); its content is
    broadcast.  A special token's string in a text gives that token.  Every document
    ends with token 1.  ``sequence_tokens`` is the length of the sequence: 2048, or
    a smaller power of two for the last few of a task.  Nothing is padded.

    Null and empty texts give that one token.  Null and repeated ids are kept as
    they are, each row packed by itself; other columns are not looked at.  No rows
    give no rows.  Nothing is shuffled: each task packs the rows it reads, and a
    repeated task gives the same sequences.
    """
    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken
        from pyspark import TaskContext

        encoder = tiktoken.Encoding("bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks.value, special_tokens=SPECIAL_TOKENS)
        packer, number = SequencePacker(), TaskContext.get().partitionId() << SEQUENCE_BITS

        def finished() -> pa.RecordBatch:
            nonlocal number
            rows = []
            for sequence in packer.done:
                used = sum(len(ids) for _, _, ids in sequence)
                offset = 0
                for (doc, tokens), start, ids in sequence:
                    rows.append((doc, start, len(ids), zlib.crc32(ids.tobytes()), tokens, number, offset, used))
                    offset += len(ids)
                number += 1
            packer.done = []
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 8)], names=names)

        names = [f.split()[0] for f in PIECE_SCHEMA.split(", ")]
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array([*encoder.encode(text.as_py() or "", allowed_special="all"), END_OF_DOCUMENT], "<u4")
                packer.add((doc, len(ids)), ids)
                if len(packer.done) >= 4096:
                    yield finished()
            yield finished()
        packer.finish()
        yield finished()

    return docs.select(F.col(id_column).cast("long"), F.col(text_column)).mapInArrow(pack, PIECE_SCHEMA)


def pack_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences: one row per piece."""
    return pack_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
