"""Spelling variants: words that differ by one character, found by walking a trie kept as a table of edges.

A walk is a state (word, what is left of it, trie node). It leaves the word's own path by
one edit. Then, level by level, all states are joined with the edges that leave their
node; one that reaches the end of another word makes the two words neighbours.

One edit leaves one half of a word as it is. So each word starts behind its first
half in a trie of all words, and behind its second half in a trie of all reversed
words. Walks thus begin where tries have few branches, and no node has a large share
of them. Chains of nodes without a branch are single edges, so the number of levels
follows the branches on a path and not the length of words.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import checkpointed, stored

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
LEAST_LETTERS = 6
LEAST_COUNT = 5
# A word is taken for a variant of a neighbour that is this many times as frequent.
FORM_FACTOR = 5
# About one word of so many per document loses a letter, so that variants exist in clean texts too.
SLIP_EVERY = 199
WORDS_PER_TASK = 500_000


def slipped(doc_id: int | None, word: str) -> str:
    """``word``, or for one in ``SLIP_EVERY`` pairs of document and word, the word without one letter."""
    h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
    if h % SLIP_EVERY:
        return word
    at = h % len(word)
    return word[:at] + word[at + 1 :]


def frequent_words(docs: DataFrame) -> DataFrame:
    """``(word, n)``: words of six or more letters that occur five times or more, in lower case for A-Z only."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                lowered = (text.as_py() or "").encode().lower().decode()
                for word, n in Counter(LETTERS.findall(lowered)).items():
                    if len(word) >= LEAST_LETTERS and len(word := slipped(doc_id, word)) >= LEAST_LETTERS:
                        counts[word] += n
                if len(counts) > WORDS_PER_TASK:
                    yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
                    counts.clear()
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    counted = docs.select("doc_id", "text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= LEAST_COUNT)


def trie(words: DataFrame) -> DataFrame:
    """All words as paths through two tries: ``id, walks, node, rest, size, child, ends``.

    ``words`` has ``id`` and ``word``. A path stops where words start their walk, where one
    ends and where paths part. Each row is a stop: what is left of the word, how much of it
    leads to the next stop, ``child``, and the ``id`` in ``ends`` if that is the word's end.
    """
    half = F.floor(F.char_length("word") / 2).cast("int")
    forward = F.struct("word", half.alias("start"), F.lit(0).alias("back"))
    backward = F.struct(F.reverse("word").alias("word"), (F.char_length("word") - half).alias("start"), F.lit(1).alias("back"))
    paths = words.select("id", F.explode(F.array(forward, backward)).alias("path")).select("id", "path.*")

    # Walks only lead to words of the same length or one more, which start one character later at most.
    node = lambda at: F.xxhash64("back", F.substring("word", F.lit(1), at))
    step = lambda at: F.struct(at.alias("at"), node(at).alias("node"), F.substring("word", at + 1, F.lit(1)).alias("next"))
    steps = paths.select("id", "back", "start", F.explode(F.transform(F.sequence(F.col("start") - 1, F.char_length("word")), step)).alias("step"))
    steps = steps.select("id", "back", "step.*", (F.col("step.at") == F.col("start")).alias("starts"))
    nodes = steps.groupBy("node").agg(F.min("next").alias("low"), F.max("next").alias("high"), F.bool_or("starts").alias("starts"))
    nodes = nodes.filter("starts OR low = '' OR low <> high").select("node")
    stops = steps.join(nodes, "node").groupBy("id", "back").agg(F.array_sort(F.collect_list(F.struct("at", "node"))).alias("stops"))

    following = F.transform("stops", lambda stop, i: F.struct(stop.alias("here"), F.get("stops", i + 1).alias("next")))
    rows = paths.join(stops, ["id", "back"]).select("id", "word", "start", F.explode(following).alias("stop")).select("id", "word", "start", "stop.*")
    ends = F.when(F.col("next.at") == F.char_length("word"), F.col("id")).alias("ends")
    rest = F.substring("word", F.col("here.at") + 1, F.char_length("word")).alias("rest")
    size = (F.col("next.at") - F.col("here.at")).alias("size")
    return stored(rows.select("id", (F.col("here.at") >= F.col("start")).alias("walks"), F.col("here.node").alias("node"), rest, size, F.col("next.node").alias("child"), ends))


def neighbours(words: DataFrame) -> DataFrame:
    """``(id, near)``: pairs of ``words`` that differ by one inserted, deleted or replaced character, in either order."""
    stops = trie(words)
    label = F.substring("rest", F.lit(1), F.col("size"))
    edges = stops.filter("child IS NOT NULL").groupBy("node", "child").agg(F.any_value(label).alias("label"), F.max("ends").alias("ends"))
    edges = stored(edges.select("node", "child", "ends", "label", F.char_length("label").alias("length")))

    # Another word parts from this one at a stop, by the first character of an edge. That one is
    # new or replaces a smaller one; pairs are found from the other word's side where it isn't so.
    after = lambda start: F.substring("rest", start, F.char_length("rest"))
    leaving = stops.filter("walks").select("id", "node", "rest", F.col("child").alias("own")).join(edges, "node").filter("NOT own <=> child")
    tail = F.substring("label", F.lit(2), F.col("length"))
    new = F.when(F.startswith("rest", tail), after(F.col("length")))
    replaced = F.when((F.col("rest") != "") & (F.col("rest") < F.col("label")) & F.startswith(after(F.lit(2)), tail), after(F.col("length") + 1))
    states = leaving.select("id", F.col("child").alias("node"), "ends", F.explode(F.array_compact(F.array(new, replaced))).alias("rest"))
    found = None
    while True:
        states = checkpointed(states)
        pairs = states.filter("rest = '' AND ends IS NOT NULL").select("id", F.col("ends").alias("near"))
        found = pairs if found is None else found.unionByName(pairs)
        states = states.filter("rest <> ''").select("id", "node", "rest")
        if states.isEmpty():
            return found.unionByName(found.select(F.col("near").alias("id"), F.col("id").alias("near"))).distinct()
        # With its one edit made, a word has a single way to go.
        states = states.join(edges, "node").filter(F.startswith("rest", F.col("label"))).select("id", F.col("child").alias("node"), "ends", after(F.col("length") + 1).alias("rest"))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Every frequent word with the more frequent word that it is probably a variant of.

    Returns ``word, n, n_near`` (neighbours, 0 if none), ``form`` and ``form_n``: the
    most frequent neighbour, the first in code-point order on ties, if it is at least
    five times as frequent, and ``root``, the last of the chain of forms, or the word
    itself. Null and empty texts have no words; a null ``doc_id`` counts as an empty
    one; repeated rows count each time; other columns are ignored.
    """
    words = checkpointed(frequent_words(docs).withColumn("id", F.monotonically_increasing_id()))
    pairs = neighbours(words.select("id", "word")).join(words.select("id", F.col("word").alias("other")), "id")
    best = pairs.join(words.select(F.col("id").alias("near"), "word", "n"), "near")
    # Trie nodes are known by hashes, so the words themselves are compared once more.
    best = best.filter(F.levenshtein("word", "other", 1) == 1)
    best = best.groupBy("id").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("order"), "word")).alias("best"))
    near = words.join(best, "id", "left").withColumn("form_n", -F.col("best.order"))
    near = near.withColumn("form_n", F.when(F.col("form_n") >= FORM_FACTOR * F.col("n"), F.col("form_n")))
    near = checkpointed(near.withColumn("form", F.when(F.col("form_n").isNotNull(), F.col("best.word"))))

    # Counts grow fivefold along a chain, so in 64 bits it has under 32 links: five doublings.
    roots = near.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(5):
        further = roots.toDF("root", "further")
        roots = checkpointed(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")))
    out = near.join(roots, "word", "left")
    return out.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n")
