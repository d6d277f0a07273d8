"""Exact deduplication of whole texts by a grace hash table.

Texts are equal when identical after lower-casing A-Z. Records are partitioned
by a digest of that content, first by Spark's shuffle and then, where a
partition outgrows its memory, again and again into spill files, until each
bucket fits a hash table that compares complete contents. Every scan task first
collapses its own copies, so a text that fills a third of a table reaches its
bucket as one record per task.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from marquee.llm.common import checkpointed, free_name

TABLE_BYTES = 64 << 20
FAN_OUT = 16


def normalised(text: str | None) -> bytes:
    """UTF-8 content with A-Z in lower case; a null text is empty."""
    return (text or "").encode().lower()


class ContentTable:
    """Python's open-addressing dict from complete content to its best record.

    The best record has the largest order value; nulls come last and the first
    of equals stays. Records are kept as slices of Arrow batches.
    """

    def __init__(self, text: str, order: str, copies: str, digest: str):
        self.text, self.order, self.copies, self.digest = text, order, copies, digest
        self.best: dict[bytes, list] = {}
        self.bytes = 0

    def add(self, batch: pa.RecordBatch) -> None:
        names = batch.schema.names
        self.bytes += batch.nbytes
        copies = batch[self.copies].to_pylist() if self.copies in names else [1] * len(batch)
        for row, (text, order, n) in enumerate(zip(batch[self.text].to_pylist(), batch[self.order].to_pylist(), copies, strict=True)):
            content = normalised(text)
            found = self.best.get(content)
            if found is None:
                self.best[content] = [order, n, batch, row]
                self.bytes += len(content) + 200
                continue
            found[1] += n
            if order is not None and (found[0] is None or order > found[0]):
                found[0], found[2], found[3] = order, batch, row

    def outgrows(self, limit: int) -> bool:
        """Whether distinct contents need over half of ``limit``, told once batches fill all of it."""
        if self.bytes <= limit:
            return False
        for part in list(self.drain()):
            self.add(part)
        return self.bytes > limit / 2

    def drain(self) -> Iterator[pa.RecordBatch]:
        """The best records with their number of copies and digest; empties the table."""
        by_batch: dict[int, tuple[pa.RecordBatch, list]] = {}
        for content, (_, n, batch, row) in self.best.items():
            by_batch.setdefault(id(batch), (batch, []))[1].append((row, n, content))
        self.best, self.bytes = {}, 0
        for batch, found in by_batch.values():
            rows, copies, contents = zip(*found, strict=True)
            kept = batch.select([c for c in batch.schema.names if c not in (self.copies, self.digest)]).take(pa.array(rows))
            digests = pa.array([hashlib.sha256(c).digest() for c in contents], pa.binary())
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(copies, pa.int64()), digests], [*kept.schema.names, self.copies, self.digest])


def grace(batches: Iterator[pa.RecordBatch], table: ContentTable, limit: int, level: int = 0) -> Iterator[pa.RecordBatch]:
    """One record per content. Past ``limit`` bytes of distinct content, what the table holds
    and all that follows is dealt to spill files by byte ``level`` of the digest."""
    for batch in batches:
        table.add(batch)
        if level < 32 and table.outgrows(limit) and len(table.best) > 1:
            break
    else:
        yield from table.drain()
        return
    with tempfile.TemporaryDirectory(prefix="text-buckets-") as folder:
        paths = [f"{folder}/{k}.arrow" for k in range(FAN_OUT)]
        writers: dict[int, pa.ipc.RecordBatchStreamWriter] = {}

        def spill(batch: pa.RecordBatch) -> None:
            buckets: dict[int, list[int]] = {}
            for row, digest in enumerate(batch[table.digest].to_pylist()):
                buckets.setdefault(digest[31 - level] % FAN_OUT, []).append(row)
            for k, rows in buckets.items():
                if k not in writers:
                    writers[k] = pa.ipc.new_stream(paths[k], batch.schema)
                writers[k].write_batch(batch.take(pa.array(rows)))

        for part in table.drain():
            spill(part)
        for batch in batches:
            table.add(batch)
            if table.bytes > limit / 2:
                for part in table.drain():
                    spill(part)
        for part in table.drain():
            spill(part)
        for writer in writers.values():
            writer.close()
        for k in sorted(writers):
            with pa.ipc.open_stream(paths[k]) as bucket:
                yield from grace(iter(bucket), table, limit, level + 1)


def distinct_texts(docs: DataFrame, copies: str, digest: str, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """The row with the largest ``doc_id`` of each text, plus how many rows share it and its digest."""
    schema = StructType([*docs.schema.fields]).add(copies, LongType()).add(digest, BinaryType())

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ContentTable("text", "doc_id", copies, digest)
        for batch in batches:
            table.add(batch)
            if table.bytes > table_bytes:
                yield from table.drain()
        yield from table.drain()

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from grace(batches, ContentTable("text", "doc_id", copies, digest), table_bytes)

    return docs.mapInArrow(collapse, schema).repartition(F.col(digest)).mapInArrow(settle, schema)


def drop_copies(docs: DataFrame) -> DataFrame:
    """One whole row per text, with the columns of ``docs``: the one with the largest ``doc_id``.

    Of rows that repeat that id as well, one stays. Null and empty texts are equal.
    """
    copies, digest = free_name(docs, "copies"), free_name(docs, "digest")
    return distinct_texts(docs, copies, digest).drop(copies, digest)


def copy_report(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """For every row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Rows that repeat the largest id of their text are all marked as kept; use
    ``drop_copies`` to get exactly one of them.
    """
    texts = docs.select("doc_id", "text")
    groups = distinct_texts(texts, "group_size", "digest", table_bytes).select("digest", F.col("doc_id").alias("keep_id"), "group_size")

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = pa.array([hashlib.sha256(normalised(t)).digest() for t in batch["text"].to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], digests], ["doc_id", "digest"])

    schema = StructType([docs.schema["doc_id"]]).add("digest", BinaryType())
    # Stored groups let the join see plain shuffles on both sides, which Spark splits where one text is hot.
    rows = texts.mapInArrow(fingerprint, schema).join(checkpointed(groups), "digest")
    return rows.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
