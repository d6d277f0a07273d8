"""Near-duplicate documents by BagMinHash signatures, bands and exact overlap.

A document is a bag of five-word shingles with their counts. Two documents are
near duplicates when the weighted Jaccard similarity of their bags, the sum of
smaller counts over the sum of larger ones, is at least 0.8.

BagMinHash gives each shingle Poisson processes of marks over time, one for each
range of counts (0-1, 1-2, 2-4, 4-8, ...), which all documents share. A document
sees the marks up to the counts that it has, and each signature slot keeps the
time of its first mark, so slots agree with the similarity as probability. Marks
are only drawn up to the time by which all slots are likely filled, so most
shingles of a long text need a single draw.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructType
from xxhash import xxh3_64_intdigest

from marquee.llm.common import WORD, checkpointed, compacted, free_name, keyed, text_or_empty
from marquee.llm.links import facing_blocks, similar_groups

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# At a similarity of 0.8, two documents miss all 40 bands of 6 slots once in 190,000 pairs,
# and share a single one once in 13,000.
BANDS, BAND_SLOTS = 40, 6
# Pairs whose signatures agree in fewer slots are not compared in full. At a similarity of 0.8,
# 240 slots agree in less than 0.68 once in 100,000 pairs.
LEAST_AGREEMENT = 0.68
SHINGLES_AT_ONCE = 200_000
BAGS_KEPT = 100
# Up to this many shingles, members of large buckets are compared by all of them; the limit only allows
# for equal hashes. Longer texts are compared by half as many at least, which show a similarity of 0.8
# as less than 0.74 once in 100,000 pairs.
SAMPLE = 2048
LEAST_COUNTED, LEAST_SAMPLED = 0.79, 0.74


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def words_of(text: str) -> list[bytes]:
    return text.lower().encode("utf-8", "surrogatepass").split()


def shingle_bag(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles and their counts; a text under five words is one shingle."""
    h = np.fromiter(map(xxh3_64_intdigest, words), "uint64", len(words))
    width = min(SHINGLE_WORDS, len(words))
    if not width:
        return h, h
    shingles = np.full(len(words) - width + 1, width, "uint64")
    for k in range(width):
        shingles = mix(shingles + h[k : len(words) - width + 1 + k])
    return np.unique(shingles, return_counts=True)


def uniform(state: np.ndarray) -> np.ndarray:
    return ((state >> np.uint64(11)).astype("float64") + 0.5) / (1 << 53)


def signatures(bags: list[tuple[np.ndarray, np.ndarray]], slots: int) -> np.ndarray:
    """First mark times, an array of (bag, slot), for non-empty bags."""
    first = np.full(len(bags) * slots, np.inf)
    doc = np.repeat(np.arange(len(bags)), [len(h) for h, _ in bags])
    shingle, count = np.concatenate([h for h, _ in bags]), np.concatenate([c for _, c in bags]).astype("int64")
    until = slots * (np.log(slots) + 3) / np.bincount(doc, count, len(bags))
    open_docs = np.ones(len(bags), bool)
    while open_docs.any():
        low, high = 0, 1
        live = np.flatnonzero(open_docs[doc])
        while len(live):
            # All processes of one range of counts, from low to high.
            d, c, state = doc[live], count[live], mix(shingle[live] ^ (np.uint64(high) * np.uint64(0xA0761D6478BD642F)))
            time = np.zeros(len(live))
            while len(d):
                state = mix(state + np.uint64(0x9E3779B97F4A7C15))
                time = time - np.log(uniform(state)) / (high - low)
                on = time <= until[d]
                d, c, state, time = d[on], c[on], state[on], time[on]
                place = mix(state ^ np.uint64(0xD6E8FEB86659FD93))
                level = low + 1 + (place >> np.uint64(32)).astype("int64") % (high - low)
                seen = level <= c
                slot = (place & np.uint64(0xFFFFFFFF)).astype("int64") % slots
                np.minimum.at(first, d[seen] * slots + slot[seen], time[seen])
            live = live[count[live] > high]
            low, high = high, 2 * high
        open_docs = np.isinf(first.reshape(len(bags), slots)).any(axis=1)
        until[open_docs] *= 2
    return first.reshape(len(bags), slots)


def band_hashes(signature: np.ndarray) -> np.ndarray:
    """One 64-bit number per band of slots, different for each band."""
    bits = signature.view("uint64").reshape(len(signature), BANDS, BAND_SLOTS)
    out = np.broadcast_to(np.arange(1, BANDS + 1, dtype="uint64"), bits.shape[:2])
    for k in range(BAND_SLOTS):
        out = mix(out + bits[:, :, k])
    return out.view("int64")


@F.pandas_udf(StructType().add("content", BinaryType()).add("bands", ArrayType(LongType())).add("slots", BinaryType()))
def sketch(texts: pd.Series) -> pd.DataFrame:
    """A digest of each text's words, the band hashes of its bag, and a byte of each signature slot; the last two are empty without a word."""
    contents, bands, slots, bags, rows, waiting = [], [[] for _ in texts], [b"" for _ in texts], [], [], 0

    def flush() -> None:
        if bags:
            signed = signatures(bags, BANDS * BAND_SLOTS)
            for row, hashes, slot in zip(rows, band_hashes(signed), mix(signed.view("uint64")).astype("uint8"), strict=True):
                bands[row], slots[row] = hashes, slot.tobytes()
        bags.clear()
        rows.clear()

    for row, text in enumerate(texts):
        words = words_of(text)
        contents.append(hashlib.blake2b(b" ".join(words), digest_size=16).digest())
        if words:
            bags.append(shingle_bag(words))
            rows.append(row)
            waiting += len(words)
        if waiting > SHINGLES_AT_ONCE:
            flush()
            waiting = 0
    flush()
    return pd.DataFrame({"content": contents, "bands": bands, "slots": slots})


@F.pandas_udf(DoubleType())
def agreement(left: pd.Series, right: pd.Series) -> pd.Series:
    """The share of signature slots in which two documents agree."""
    if left.empty:
        return pd.Series(dtype="float64")
    a, b = (np.frombuffer(b"".join(side), "uint8").reshape(len(side), -1) for side in (left, right))
    return pd.Series((a == b).mean(axis=1))


@F.pandas_udf(BinaryType())
def bag_sample(texts: pd.Series) -> pd.Series:
    """32-bit hashes of each text's shingles, a shingle's occurrences counting as different ones.

    Above ``SAMPLE`` shingles, only hashes below a power of two stay, the same ones in all
    texts. The first number says how many times their range was halved for that.
    """

    def one(text: str) -> bytes:
        shingles, counts = shingle_bag(words_of(text))
        nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        hashes = mix(np.repeat(shingles, counts) + nth.astype("uint64") * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
        halved = max(0, (len(hashes) - 1) // SAMPLE).bit_length()
        return np.r_[np.uint64(halved), np.unique(hashes[hashes < 1 << (32 - halved)])].astype("uint32").tobytes()

    return texts.map(one)


def overlapping_pairs(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of nodes from facing blocks that are in different groups and whose bag samples are similar enough."""
    samples = lambda column: [np.frombuffer(s, "uint32") for s in column.to_pylist()]
    for batch in blocks:
        for row in range(len(batch)):
            node, root, other, other_root = (batch[c][row].values.to_numpy() for c in ("node", "root", "other", "other_root"))
            ours, theirs = samples(batch["sketch"][row].values), samples(batch["other_sketch"][row].values)
            halved, ends = np.array([s[0] for s in ours]), np.cumsum([0] + [len(s) - 1 for s in ours])
            hashes = np.concatenate([s[1:] for s in ours])
            distinct, place = np.unique(hashes, return_inverse=True)
            count = lambda marked, ends=ends: np.diff(np.r_[0, np.cumsum(marked)][ends])
            sizes = {}
            for k, sample in enumerate(theirs):
                # Both samples count as far as the range of the smaller one goes.
                if sample[0] not in sizes:
                    sizes[sample[0]] = count(hashes < 1 << (32 - int(sample[0])))
                size = np.searchsorted(sample[1:], 1 << (32 - halved.astype("int64")))
                marked = np.zeros(len(distinct), bool)
                marked[np.isin(distinct, sample[1:], assume_unique=True)] = True
                common = count(marked[place])
                least = np.where(np.maximum(halved, sample[0]) > 0, LEAST_SAMPLED, LEAST_COUNTED)
                found = node[(common >= least * (sizes[sample[0]] + size - common)) & (root != other_root[k])]
                if len(found):
                    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.full(len(found), other[k]))], ["a", "b"])


@F.pandas_udf(DoubleType())
def bag_similarity(left: pd.Series, right: pd.Series) -> pd.Series:
    """Weighted Jaccard similarity of two texts' shingle bags, counted in full."""
    # Leaders of buckets come back in many pairs.
    bag = lru_cache(BAGS_KEPT)(lambda text: shingle_bag(words_of(text)))

    def one(a: str, b: str) -> float:
        (x, m), (y, n) = bag(a), bag(b)
        _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
        common = np.minimum(m[i], n[j]).sum()
        return float(common / (m.sum() + n.sum() - common))

    return pd.Series([one(a, b) for a, b in zip(left, right, strict=True)], dtype="float64")


def near_duplicates(docs: DataFrame, compare_all: bool = True) -> DataFrame:
    """For every row of ``docs``: ``doc_id, keep_id, group_size, kept``.

    Groups are connected by links of similarity 0.8 or more; texts with the same
    words in lower case are one node. The smallest ``doc_id`` of a group stays.
    Null texts and texts without a word form one group.

    All documents that share a band are compared, unless a link already joins them.
    In a large family of edited copies that are mostly not similar to a common one,
    that takes time with the square of its size. Without ``compare_all``, each is compared
    with a few others there, which finds over nine in ten of the links that join groups.
    """
    key = F.xxhash64(text_or_empty())
    rows = checkpointed(docs.select("doc_id", key.alias("text_key"), sketch(text_or_empty()).alias("s")).select("doc_id", "text_key", "s.*"))
    nodes = rows.groupBy("content").agg(F.min(F.struct("doc_id", "text_key")).alias("first"), F.any_value("bands").alias("bands"), F.any_value("slots").alias("slots"), F.count("*").alias("copies"))
    nodes = checkpointed(nodes.withColumn("node", F.monotonically_increasing_id()))

    bands = nodes.select("node", F.explode("bands").alias("band"))
    mates = bands.groupBy("band").agg(F.count("*").alias("size")).filter("size > 1")
    wanted = checkpointed(bands.join(mates, "band").select("node").distinct().join(nodes.select("node", "first", "slots"), "node"))
    texts = docs.select("doc_id", key.alias("text_key"), text_or_empty().alias("text"))
    same = texts["doc_id"].eqNullSafe(wanted["first.doc_id"]) & (texts["text_key"] == wanted["first.text_key"])
    shingles = F.greatest(F.regexp_count("text", F.lit(WORD)) - (SHINGLE_WORDS - 1), F.lit(1))
    texts = keyed(texts.join(wanted, same).select("node", "text", shingles.alias("n")).dropDuplicates(["node"]), "node")
    signed = keyed(wanted.select("node", "slots"), "node")

    def verify(pairs: DataFrame) -> DataFrame:
        both = pairs.join(signed.toDF("a", "left"), "a").join(signed.toDF("b", "right"), "b")
        close = compacted(both.filter(agreement("left", "right") >= LEAST_AGREEMENT).select("a", "b"))
        both = close.join(texts.toDF("a", "left", "n_left"), "a").join(texts.toDF("b", "right", "n_right"), "b")
        # The similarity cannot exceed the ratio of the bags' sizes.
        both = both.filter(F.least("n_left", "n_right") >= SIMILARITY * F.greatest("n_left", "n_right"))
        return both.filter(bag_similarity("left", "right") >= SIMILARITY).select("a", "b")

    def near_pairs(split: DataFrame) -> DataFrame:
        samples = texts.join(split.select("node").distinct(), "node").select("node", bag_sample("text").alias("sketch"))
        return facing_blocks(split, samples).mapInArrow(overlapping_pairs, "a long, b long")

    roots = similar_groups(nodes.select("node", F.col("bands").alias("buckets")), verify, compare_all=compare_all, near_pairs=near_pairs)
    grouped = nodes.select("content", "first", "copies", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    groups = grouped.groupBy("root").agg(F.min("first").alias("keep"), F.sum("copies").alias("group_size"))
    classes = checkpointed(grouped.select("content", "root").join(checkpointed(groups), "root"))
    out = rows.select("doc_id", "text_key", "content").join(classes, "content")
    kept = F.struct("doc_id", "text_key").eqNullSafe(F.col("keep"))
    return out.select("doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size", kept.alias("kept"), "text_key")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with their own columns, that stay of their groups; of repeated rows, all stay or none."""
    kept_row = free_name(docs, "kept_row")
    kept = near_duplicates(docs).filter("kept").select(F.struct("doc_id", "text_key").alias(kept_row)).distinct()
    row = F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_key"))
    return docs.join(kept, row.eqNullSafe(F.col(kept_row)), "left_semi")
