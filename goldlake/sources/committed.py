"""Stored tables made of folders that count only once they are complete.

Every write goes to a new folder of the table.  Spark marks it as complete when
all its files are in place, and readers look at marked folders only, so a write
that stops half-way is never seen and can simply be repeated.  A write either
adds rows or holds the table's whole new content; a table is the newest whole
folder and what was added since.  Nothing is ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


#: Ends the names of folders that hold a table's whole content.
WHOLE = "-whole"


def complete_folders(spark: SparkSession, table: str) -> list[str]:
    """Paths of the complete folders that make up the table, oldest first."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    folders = [s.getPath() for s in fs.listStatus(root) if s.isDirectory() and s.getPath().getName().startswith("write=")]
    done = sorted(p.toString() for p in folders if fs.exists(p.suffix("/_SUCCESS")))
    whole = [k for k, path in enumerate(done) if path.endswith(WHOLE)]
    return done[whole[-1]:] if whole else done


def new_folder(spark: SparkSession, table: str, whole: bool = False) -> str:
    """A folder for the next write, named to sort after the complete ones; ``whole`` if it takes the place of all of them."""
    done = complete_folders(spark, table)
    number = int(done[-1].rsplit("write=", 1)[1].split("-", 1)[0]) + 1 if done else 1
    return f"{table}/write={number:08d}-{uuid.uuid4().hex}{WHOLE if whole else ''}"


def append_rows(df: DataFrame, table: str) -> None:
    """Add the rows to a stored table, all of them or none."""
    df.write.parquet(new_folder(df.sparkSession, table))


def read_appended(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """All rows ever appended; no rows if nothing was."""
    folders = complete_folders(spark, table)
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def replace_table(df: DataFrame, table: str) -> DataFrame:
    """Write the rows as the table's new content and read them back, which also cuts the lineage."""
    folder = new_folder(df.sparkSession, table, whole=True)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
