"""Assign rows to shards through a permutation-filled lookup table.

Every shard orders the slots of a prime-sized table by a permutation of its own,
and the shards take turns claiming their next free slot.  All shards end up with
the same share of slots to within one, and adding or removing a shard moves
little more than that shard's share of the rows.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Prime number of slots; many times the number of shards, so shares differ by well under one percent.
TABLE_SLOTS = 65537
SHARDS = tuple(f"shard-{i:03d}" for i in range(64))


def slot_owners(shards: tuple[str, ...], slots: int = TABLE_SLOTS) -> list[str]:
    """The shard that owns each slot; the order of ``shards`` does not matter, repeats count once."""
    names = sorted(set(shards))
    if not names or len(names) > slots:
        raise ValueError(f"between 1 and {slots} distinct shards are needed, got {len(names)}")
    place = [zlib.crc32(f"offset:{n}".encode()) % slots for n in names]
    skip = [zlib.crc32(f"skip:{n}".encode()) % (slots - 1) + 1 for n in names]
    owners: list[str | None] = [None] * slots
    free = slots
    while free:
        for k, name in enumerate(names):
            while owners[place[k]] is not None:
                place[k] = (place[k] + skip[k]) % slots
            owners[place[k]] = name
            free -= 1
            if not free:
                break
    return owners


def assign_shards(rows: DataFrame, key: str, shards: tuple[str, ...] = SHARDS, slots: int = TABLE_SLOTS) -> DataFrame:
    """``rows`` with two more columns, ``slot`` and ``shard``.

    The slot is a hash of ``key`` modulo the table size, so equal keys share a
    shard and a null key has a fixed one too.  The lookup table has ``slots`` rows
    whatever the size of ``rows``, so it is broadcast and nothing is shuffled.
    Columns of ``rows`` already named slot or shard are replaced.
    """
    table = rows.sparkSession.createDataFrame(list(enumerate(slot_owners(shards, slots))), "slot long, shard string")
    placed = rows.drop("slot", "shard").withColumn("slot", F.pmod(F.xxhash64(F.col(key)), F.lit(slots)))
    return placed.join(F.broadcast(table), "slot").select(*placed.columns, "shard")


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shard of every document, by its id."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return assign_shards(docs.select("doc_id", "source", "n_chars"), "doc_id")
