"""Phrase collocations: frequent phrases of two to five words that say more than their parts.

Texts are hashed in numpy. Prefix polynomials over bytes give every word a Rabin-Karp
fingerprint, prefix polynomials over words give one to every phrase. Phrases are
counted by length, from single words up: one can only be frequent if the phrases
without its first and without its last word are, so only fingerprints of those are
shuffled. Which ones these are is known from a bitmap of fixed size; if it fills up,
more is shuffled, but nothing is lost.

In the end, each task reads the text at one occurrence of each frequent fingerprint,
compares all others with it word by word, and counts those with another text apart.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from marquee.llm.common import checkpointed

MOST_WORDS = 5
LEAST_COUNT = 100
TOP = 2000
NO_LANGUAGE = "und"
# A task's memory follows these sizes. Frequent phrases are read again after each PHRASES_PER_TASK, so a small limit repeats most of them.
BLOCK_BYTES = 2 << 20
GRAMS_PER_TASK = 1_000_000
PHRASES_PER_TASK = 300_000
ROWS_PER_BATCH = 50_000
# Only so many bits of a fingerprint are shuffled. Phrases that share them are counted together, and told apart when texts are read.
SHUFFLED_BITS = 40
BITMAP_BITS = 1 << 26
BITMAP_PART = 1 << 15
PLACES = 64

BREAK = re.compile(rb"[.,;:!?\x0A-\x0D]")
IS_BREAK, IS_SPACE = np.zeros(256, bool), np.zeros(256, bool)
IS_BREAK[list(b".,;:!?\n\v\f\r")] = True
IS_SPACE[list(b" \t")] = True
# An odd base has an inverse modulo 2^64, which moves a polynomial back to power zero.
BYTE_BASE, WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Powers:
    """Powers of ``base`` and of its inverse, computed as far as texts need them."""

    def __init__(self, base: int):
        self.bases = base, pow(base, -1, 1 << 64)
        self.tables = np.ones(1, "uint64"), np.ones(1, "uint64")

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.tables[0]) < n:
            self.tables = tuple(np.cumprod(np.r_[np.uint64(1), np.full(n, b, "uint64")]) for b in self.bases)
        return self.tables[0][:n], self.tables[1][:n]


def window_hashes(values: np.ndarray, starts: np.ndarray, stops: np.ndarray, powers: Powers) -> np.ndarray:
    """Fingerprints of ``values[start:stop]`` for all pairs of start and stop."""
    up, down = powers.upto(len(values) + 1)
    prefix = np.zeros(len(values) + 1, "uint64")
    np.cumsum(values * up[:-1], out=prefix[1:])
    return mix((prefix[stops] - prefix[starts]) * down[starts] + (stops - starts).astype("uint64"))


class Block:
    """The words of some texts, in order, with the piece between break marks and the language of each."""

    def __init__(self, texts: list[bytes], languages: list[str], powers: tuple[Powers, Powers]):
        self.powers = powers
        # Texts are joined by a line feed, which ends a piece.
        self.data = np.frombuffer(b"\n".join(texts).lower(), "uint8")
        breaks = IS_BREAK[self.data]
        edges = np.flatnonzero(np.diff(np.r_[False, ~(breaks | IS_SPACE[self.data]), False]))
        self.starts, self.stops = edges[::2], edges[1::2]
        self.piece = np.cumsum(breaks, dtype="int32")[self.starts]
        self.languages, codes = np.unique(np.array(languages, object), return_inverse=True)
        ends = np.cumsum([len(t) + 1 for t in texts])
        self.language = codes[np.searchsorted(ends, self.starts, "right")]
        seeds = np.array([xxh3_64_intdigest(lang) for lang in self.languages], "uint64")
        self.words = mix(window_hashes(self.data.astype("uint64"), self.starts, self.stops, powers[0]) ^ seeds[self.language])

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and fingerprints of all phrases of ``n`` words within one piece."""
        first = np.arange(max(0, len(self.words) - n + 1))
        first = first[self.piece[first] == self.piece[first + n - 1]]
        return first, window_hashes(self.words, first, first + n, self.powers[1])

    def word_ids(self) -> tuple[np.ndarray, list[bytes]]:
        """A number for each word, equal for equal words only, and the words by number."""
        inside = ~(IS_BREAK | IS_SPACE)[self.data]
        offsets = np.r_[0, np.cumsum(self.stops - self.starts)].astype("int64")
        words = pa.Array.from_buffers(pa.large_binary(), len(self.starts), [None, pa.py_buffer(offsets), pa.py_buffer(self.data[inside])])
        coded = words.dictionary_encode()
        return coded.indices.to_numpy(), coded.dictionary.to_pylist()


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """Blocks of about ``BLOCK_BYTES``; longer texts are cut behind a break mark."""
    texts, languages, size, powers = [], [], 0, (Powers(BYTE_BASE), Powers(WORD_BASE))
    for batch in batches:
        for text, language in zip(batch["text"], batch["lang"].to_pylist(), strict=True):
            rest = (text.as_py() or "").encode()
            while rest:
                cut = BREAK.search(rest, BLOCK_BYTES)
                texts.append(rest[: cut.end()] if cut else rest)
                languages.append(NO_LANGUAGE if language is None else language)
                size, rest = size + len(texts[-1]), rest[cut.end() :] if cut else b""
                if size > BLOCK_BYTES:
                    yield Block(texts, languages, powers)
                    texts, languages, size = [], [], 0
    if texts:
        yield Block(texts, languages, powers)


def listed(bitmap: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """Which fingerprints have their bit set."""
    bit = fingerprints & np.uint64(8 * len(bitmap) - 1)
    return (bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype("uint8")) & 1 > 0


def bitmap_of(frequent: DataFrame) -> np.ndarray:
    """A bit for each fingerprint, set by the executors in parts of 4 KB; 8 MB in all, however many there are."""
    bit = F.col("fingerprint").bitwiseAND(F.lit(BITMAP_BITS - 1))
    parts = frequent.groupBy(F.floor(bit / BITMAP_PART).alias("part")).agg(F.bitmap_construct_agg(bit % BITMAP_PART).alias("bits"))
    bitmap = np.zeros(BITMAP_BITS // 8, "uint8")
    for part, bits in parts.collect():
        bitmap[part * BITMAP_PART // 8 :][: len(bits)] = np.frombuffer(bits, "uint8")
    return bitmap


def in_batches(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts of ``ROWS_PER_BATCH`` rows, since Spark holds a whole batch outside its heap."""
    for start in range(0, len(batch), ROWS_PER_BATCH):
        yield batch.slice(start, ROWS_PER_BATCH)


def count_grams(n: int, shorter: np.ndarray | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts a task's phrases of ``n`` words whose two phrases of one word less are in ``shorter``."""

    def merged(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        distinct, place = np.unique(np.concatenate([f for f, _ in found]), return_inverse=True)
        return distinct, np.bincount(place, np.concatenate([c for _, c in found]), len(distinct)).astype("int64")

    def rows(fingerprints: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        return in_batches(pa.RecordBatch.from_arrays([pa.array(fingerprints.view("int64")), pa.array(counts)], ["fingerprint", "n"]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, waiting = [], 0
        for block in blocks(batches):
            first, grams = block.grams(n)
            if shorter is not None:
                known = np.zeros(len(block.words) + 1, bool)
                start, below = block.grams(n - 1)
                known[start] = listed(shorter, below)
                grams = grams[known[first] & known[first + 1]]
            found.append(np.unique(grams & np.uint64((1 << SHUFFLED_BITS) - 1), return_counts=True))
            waiting += len(found[-1][0])
            if waiting > GRAMS_PER_TASK:
                found = [merged(found)]
                waiting = len(found[0][0])
                if waiting > GRAMS_PER_TASK / 2:
                    yield from rows(*found[0])
                    found, waiting = [], 0
        if found:
            yield from rows(*merged(found))

    return count


def read_phrases(block: Block, bitmaps: list[np.ndarray]) -> Counter[tuple[str, bytes]]:
    """Counts by language and text the phrases whose fingerprints are in ``bitmaps``, and all words as phrase ''."""
    ids, words = block.word_ids()
    counts = Counter({(block.languages[k], b""): int(n) for k, n in enumerate(np.bincount(block.language)) if n})
    for n, bitmap in enumerate(bitmaps, 1):
        first, grams = block.grams(n)
        frequent = listed(bitmap, grams)
        first, grams = first[frequent], grams[frequent]
        _, pointer, group, size = np.unique(grams, return_index=True, return_inverse=True, return_counts=True)
        shown = first[pointer]
        other = block.language[first] != block.language[shown[group]]
        for k in range(n):
            other |= ids[first + k] != ids[shown[group] + k]
        text = lambda at: (block.languages[block.language[at]], b" ".join([words[i] for i in ids[at : at + n]]))
        size = size - np.bincount(group[other], minlength=len(size))
        for at, times in zip(shown.tolist(), size.tolist(), strict=True):
            counts[text(at)] += times
        for at in first[other].tolist():
            counts[text(at)] += 1
    return counts


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """``(lang, phrase, f)`` of all phrases of one to five words that occur ``least`` times or more.

    The empty phrase has the number of all words of its language.
    """
    texts, bitmaps = docs.select("text", "lang"), []
    for n in range(1, MOST_WORDS + 1):
        counted = texts.mapInArrow(count_grams(n, bitmaps[-1] if bitmaps else None), "fingerprint long, n long")
        frequent = counted.groupBy("fingerprint").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
        bitmaps.append(bitmap_of(frequent))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[tuple[str, bytes]] = Counter()

        def drain() -> pa.RecordBatch:
            languages, phrases = zip(*counts, strict=True) if counts else ((), ())
            batch = [pa.array(languages, pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(counts.values(), pa.int64())]
            counts.clear()
            return pa.RecordBatch.from_arrays(batch, ["lang", "phrase", "n"])

        for block in blocks(batches):
            counts.update(read_phrases(block, bitmaps))
            if len(counts) > PHRASES_PER_TASK:
                yield from in_batches(drain())
        yield from in_batches(drain())

    read_texts = texts.mapInArrow(read, "lang string, phrase string, n long")
    return read_texts.groupBy("lang", "phrase").agg(F.sum("n").alias("f")).filter((F.col("f") >= least) | (F.col("phrase") == ""))


def collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP) -> DataFrame:
    """Each language's best phrases of two to five words: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase that occurs ``a`` times, cut into parts that occur ``l`` and ``r`` times
    among ``n`` words, scores 1000 * a * n / (l * r), rounded down; its lowest cut
    counts, the first on ties. A phrase that always occurs within a longer one is left
    out. Order: score, ``a``, then phrase by code point. Texts count in lower case for
    A-Z; null and empty texts have no words; a null ``lang`` is ``und``; repeated rows
    count each time; other columns are ignored.
    """
    counts = checkpointed(phrase_counts(docs, least))
    words = F.split("phrase", " ")
    phrases = counts.filter(F.contains("phrase", F.lit(" "))).select("lang", "phrase", F.col("f").alias("a"), words.alias("words"), F.size(words).alias("size"))
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")

    # If a longer phrase covers all of one's occurrences, so does one that is longer by a single word.
    inner = F.explode(F.array(part(F.lit(1), F.col("size") - 1), part(F.lit(2), F.col("size") - 1))).alias("phrase")
    covers = phrases.filter("size > 2").select("lang", inner, "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    phrases = phrases.join(covers, ["lang", "phrase"], "left").filter("longer IS NULL OR longer < a")

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    cuts = cuts.join(counts.toDF("lang", "left", "l"), ["lang", "left"]).join(counts.toDF("lang", "right", "r"), ["lang", "right"])
    # One language may have most phrases, so its total is looked up in many places.
    totals = counts.filter("phrase = ''").select("lang", F.col("f").alias("n"), F.explode(F.sequence(F.lit(0), F.lit(PLACES - 1))).alias("place"))
    cuts = cuts.withColumn("place", F.pmod(F.hash("phrase"), F.lit(PLACES))).join(totals, ["lang", "place"])
    lowest = F.min(F.struct(exact_score().alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(lowest).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def exact_score() -> Column:
    """1000 * a * n / (l * r), rounded down, in whole numbers of up to 38 digits."""
    return F.expr("CAST(1000 * a AS DECIMAL(19, 0)) * CAST(n AS DECIMAL(18, 0)) DIV (CAST(l AS DECIMAL(18, 0)) * CAST(r AS DECIMAL(18, 0)))")
