"""Mixing of sources to target weights, in DataFrame operations only.

Every document gets a hash-random key. Within each source, documents are
ordered by key and their word counts summed up across hash ranges; the mix takes
whole passes over a source as far as its budget reaches and cuts the last pass at
the exact word. Hash ranges split a source of any size over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.common import WORD, checkpointed, free_name, text_or_empty

ROWS_PER_RANGE = 5_000
MOST_EPOCHS = 3


def cycling_weights(position: Column) -> Column:
    """Weights 1, 2, 3, repeating, for source positions from 0."""
    return position % 3 + 1


def source_targets(sizes: DataFrame) -> DataFrame:
    """``sizes`` (with source and source_size; a row per source) plus the ``target`` words of each.

    Sources in code-point order, null last, weigh 1, 2, 3, repeating, and share
    the words of all. No target passes ``MOST_EPOCHS`` times its source; what
    is cut off there goes to the others by weight. With sources sorted by
    size per weight, the capped ones come first, so running sums find the level.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    s = sizes.withColumn("weight", cycling_weights(F.row_number().over(in_order) - 1)).withColumn("most", MOST_EPOCHS * F.col("source_size"))
    by_need = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward, everything = by_need.rowsBetween(Window.unboundedPreceding, -1), by_need.rowsBetween(0, Window.unboundedFollowing), Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))
    s = s.withColumn("level", left / F.sum("weight").over(onward))
    open_level = F.min(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct(F.col("most") / F.col("weight"), -F.col("level")))).over(everything)
    # Where sizes per weight tie, the first in order has the highest level.
    target = F.least(F.col("most").cast("double"), F.coalesce(-open_level["col2"], F.lit(0.0)) * F.col("weight"))
    return s.withColumn("target", target).drop("weight", "most", "level")


def take(docs: DataFrame, source: str, size: str, key: str, rows: int) -> DataFrame:
    """``docs`` plus ``source_size``, ``target`` and ``taken``, the words that the mix takes of each row."""
    ranges = max(1, rows // ROWS_PER_RANGE)
    # The key's upper bits choose the range, so ranges follow the order of keys.
    part = F.floor((F.shiftrightunsigned(key, 11) / F.lit(float(1 << 53))) * ranges).cast("int")
    cell = {free_name(docs, "in_source"): F.coalesce(source, F.lit("")), free_name(docs, "no_source"): F.col(source).isNull(), free_name(docs, "key_range"): part}
    docs = docs.withColumns(cell)
    by = list(cell)
    sums = checkpointed(docs.groupBy(by).agg(F.sum(size).alias("words")))
    named = sums.groupBy(by[:2]).agg(F.sum("words").alias("source_size")).withColumn("source", F.when(~F.col(by[1]), F.col(by[0])))
    earlier = Window.partitionBy(by[:2]).orderBy(by[2]).rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(*by, F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"))
    starts = checkpointed(starts.join(source_targets(named).drop("source"), by[:2]))

    before = free_name(docs, "words_before")
    within = Window.partitionBy(by).orderBy(key, size).rowsBetween(Window.unboundedPreceding, -1)
    placed = docs.join(starts, by).withColumn(before, F.coalesce(F.sum(size).over(within), F.lit(0)))
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - passes * F.col("source_size") - F.col("start") - F.col(before)
    taken = passes * F.col(size) + F.greatest(F.lit(0), F.least(F.col(size), rest))
    return placed.withColumn("taken", taken.cast("long")).drop(*by, before, "start")


def mix_report(docs: DataFrame, seed: int = 0) -> DataFrame:
    """For every row: ``doc_id, size, source_size, target, taken``, all in words.

    Texts that are null or hold no word have size 0 and are not taken. The same
    rows give the same mix, however they are stored.
    """
    sized = checkpointed(docs.select("doc_id", "source", word_count().alias("size"), random_key(seed).alias("key")))
    return take(sized, "source", "size", "key", sized.count()).select("doc_id", "size", "source_size", "target", "taken")


def mix_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: the rows of ``docs`` as often as taken, with their own columns.

    The last pass over a source ends inside one document, of which the mix has
    the first words only.
    """
    columns = docs.columns
    row, size, key = "mixed_row", "mixed_size", "mixed_key"
    sized = docs.select(F.struct("*").alias(row), F.col("source"), word_count().alias(size), random_key(seed).alias(key))
    mixed = take(sized, "source", size, key, docs.count()).filter("taken > 0")
    mixed = mixed.select(row, size, "taken", F.explode(F.sequence(F.lit(0), F.floor((F.col("taken") - 1) / F.col(size)))).alias("nth"))
    words = F.col("taken") - F.col("nth") * F.col(size)
    text = F.col(f"{row}.text")
    start = F.array_join(F.slice(F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0)), 1, words.cast("int")), "")
    cut = F.when(words < F.col(size), start).otherwise(text)
    return mixed.select(*[cut.alias(c) if c == "text" else F.col(f"{row}.`{c}`") for c in columns])


def word_count() -> Column:
    return F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long")


def random_key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text")
