"""Sharding by longest-processing-time scheduling over groups that stay together.

Rows with equal texts form a group. Groups are placed largest first, each on
the shard with the fewest bytes so far, found through a heap. The schedule runs
on a bounded number of units at any corpus size: a group that holds at least
1/``units`` of all bytes is a unit of its own, and smaller groups travel in
``units`` bundles chosen by a hash of their text.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.common import checkpointed, text_or_empty

ROWS_PER_BUCKET = 10_000


def schedule(sizes: list[tuple[int, object]], shards: int) -> dict[object, int]:
    """Shard of each unit: largest first, always to the least-loaded shard."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for size, unit in sorted(sizes, key=lambda s: (-s[0], str(s[1]))):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + size, shard))
        placed[unit] = shard
    return placed


def assign_shards(docs: DataFrame, shards: int = 16, units: int = 16_384) -> DataFrame:
    """For every row: ``doc_id, size, text_crc32, law, shard, slot, grown_shard``.

    ``size`` is the text's UTF-8 bytes plus 1; null and empty texts are equal.
    Shards hold nearly equal bytes (``law`` is ``bytes``), unless one group is
    larger than a shard's share. Slots number the rows of a shard from 0.
    """
    text = text_or_empty()
    sized = docs.select("doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.unhex(F.sha2(text, 256)).alias("content"))
    sized = checkpointed(sized.withColumn("bundle", F.pmod(F.xxhash64("content"), F.lit(units)).cast("int")))
    rows, total = sized.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    groups = checkpointed(sized.groupBy("content", "bundle").agg(F.sum("size").alias("bytes")))
    alone = F.col("bytes") * units >= total
    # At most `units` groups can each hold 1/units of all bytes, and there are `units` bundles.
    large = groups.filter(alone).select("content", "bytes").collect()
    bundles = groups.filter(~alone).groupBy("bundle").agg(F.sum("bytes").alias("bytes")).collect()
    placed = schedule([(r["bytes"], bytes(r["content"])) for r in large] + [(r["bytes"], r["bundle"]) for r in bundles], shards)

    spark = docs.sparkSession
    by_content = spark.createDataFrame([(bytearray(k), s) for k, s in placed.items() if isinstance(k, bytes)], "content binary, own_shard int")
    by_bundle = spark.createDataFrame([(k, s) for k, s in placed.items() if isinstance(k, int)], "bundle int, bundle_shard int")
    sharded = sized.join(F.broadcast(by_content), "content", "left").join(F.broadcast(by_bundle), "bundle", "left")
    sharded = sharded.select("doc_id", "size", "text_crc32", F.coalesce("own_shard", "bundle_shard").alias("shard"))
    return number_slots(sharded, rows).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def number_slots(sharded: DataFrame, rows: int) -> DataFrame:
    """Gapless ``slot`` numbers from 0 within each ``shard``, without sorting a shard in one task.

    Rows fall into hash buckets of about ``ROWS_PER_BUCKET``; a bucket's rows
    are numbered on from the rows of the shard's earlier buckets.
    """
    buckets = max(1, rows // (ROWS_PER_BUCKET * 16))
    bucketed = sharded.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(buckets)))
    counts = bucketed.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "bucket").orderBy("doc_id", "text_crc32", "size")
    return bucketed.join(starts, ["shard", "bucket"]).withColumn("slot", F.col("start") + F.row_number().over(within) - 1)
