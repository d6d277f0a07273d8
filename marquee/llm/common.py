"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.session import checkpoint_root, scratch_folder

ROWS_PER_TASK = 100_000
# White space that separates words: space, tab, line feed, vertical tab, form feed, return.
WORD = r"[^\x20\x09-\x0D]+"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def compacted(df: DataFrame) -> DataFrame:
    """``df`` in the checkpoint folder, read by one task for every ``ROWS_PER_TASK`` rows.

    Small results of many tasks would otherwise keep that many tasks, and files, in all later shuffles.
    """
    df = checkpointed(df)
    return df.coalesce(1 + df.count() // ROWS_PER_TASK)


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept as Parquet beside the checkpoints, which takes less room than those."""
    path = scratch_folder(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def keyed(df: DataFrame, key: str) -> DataFrame:
    """``df`` in the checkpoint folder, dealt by ``key``, so that later joins on it don't move it again."""
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return checkpointed(df.repartition(partitions, key))


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, lengthened until no column of ``df`` has that name in any letter case."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))
