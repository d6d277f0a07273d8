"""Document quality: word statistics, base rules and gradient-boosted trees.

The trees are trained on a bounded sample of labelled documents and stored as
flat numpy node arrays, so a batch of documents descends all trees at once.
Features that can only speak against a text, such as its share of symbols, are
held monotonic: raising one never raises the score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from marquee.llm.common import free_name, text_or_empty

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
UPPER = bytes(range(ord("A"), ord("Z") + 1))
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks", "n_lines", "n_chars"]
# Model features and the direction in which each may move the score (-1: only down, 0: either).
FEATURES = {"symbols": -1, "capitals": -1, "duplicate_lines": -1, "repeated_words": -1, "marks": 0, "word_length": 0, "words": 0, "line_words": 0}


def repeated_words(words: list[bytes]) -> int:
    """Words inside a window of three words that occurs at least twice in the text."""
    if len(words) < 4:
        return 0
    h = np.fromiter(map(hash, words), "int64", len(words)).view("uint64")
    windows = h[:-2] * np.uint64(0x9E3779B97F4A7C15) + h[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + h[2:]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    found, inside = np.isin(windows, twice), np.zeros(len(words), bool)
    for k in range(3):
        inside[k : len(words) - 2 + k] |= found
    return int(inside.sum())


def text_statistics(text: str) -> tuple[int, ...]:
    """The values of ``STATISTICS`` for one whole text."""
    data = text.encode("utf-8", "surrogatepass")
    words, seen, duplicates = data.split(), set(), 0
    lines = text.split("\n")
    for line in lines:
        if line in seen and line.strip(SPACES):
            duplicates += 1
        seen.add(line)
    spaces = sum(map(text.count, SPACES))
    upper = len(data) - len(data.translate(None, UPPER))
    return (len(words), len(text) - spaces, sum(map(text.count, SYMBOLS)), duplicates, repeated_words(words), upper, text.count("!") + text.count("?"), len(lines), len(text))


def features(s: pd.DataFrame) -> np.ndarray:
    words, chars, lines = s["n_words"].clip(lower=1), s["word_chars"].clip(lower=1), s["n_lines"].clip(lower=1)
    columns = [s["n_symbols"] / chars, s["n_upper"] / chars, s["n_dup_lines"] / lines, s["n_repeat_words"] / words, s["n_marks"] / words, s["word_chars"] / words, np.log1p(s["n_words"]), s["n_words"] / lines]
    return np.column_stack(columns).astype("float64")


@dataclass(frozen=True)
class Trees:
    """Complete binary trees in arrays of (tree, node); node k has children 2k+1 and 2k+2."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float
    cut: float  # least score of a text that is kept

    def score(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of good quality for each row of features."""
        trees, rows = np.arange(len(self.feature)), np.arange(len(x))[:, None]
        node = np.zeros((len(x), len(trees)), "int64")
        for _ in range(int(np.log2(self.value.shape[1] + 1)) - 1):
            node = 2 * node + 1 + (x[rows, self.feature[trees, node]] > self.threshold[trees, node])
        return self.base + self.value[trees, node].sum(axis=1)


def fit_trees(x: np.ndarray, y: np.ndarray, directions: list[int], trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 64) -> Trees:
    """Boosted regression trees on the logistic loss, with monotonic ``directions`` per feature.

    A split against its feature's direction is not taken, and the midpoint of
    the two sides bounds all values below, which keeps whole trees monotonic.
    """
    share = np.clip(y.mean() if len(y) else 1.0, 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    nodes = 2 ** (depth + 1) - 1
    feature, threshold, value = np.zeros((trees, nodes), "int64"), np.full((trees, nodes), np.inf), np.zeros((trees, nodes))
    if len(np.unique(y)) < 2:
        return Trees(feature, threshold, value, base, -np.inf)
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(x.shape[1])]
    binned = np.column_stack([np.searchsorted(e, x[:, f], "left") for f, e in enumerate(edges)])
    score = np.full(len(y), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        grad, hess = y - p, p * (1 - p)
        best = lambda g, h: g / (h + 1.0)
        work = [(0, np.arange(len(y)), -np.inf, np.inf)]
        while work:
            k, rows, low, high = work.pop()
            g, h = grad[rows].sum(), hess[rows].sum()
            value[t, k] = rate * np.clip(best(g, h), low, high)
            if 2 * k + 2 >= nodes:
                score[rows] += value[t, k]
                continue
            top = (1e-6, 0, np.inf, 0.0)
            for f, e in enumerate(edges):
                if not len(e):
                    continue
                gl = np.cumsum(np.bincount(binned[rows, f], grad[rows], len(e) + 1))[:-1]
                hl = np.cumsum(np.bincount(binned[rows, f], hess[rows], len(e) + 1))[:-1]
                left, right = np.clip(best(gl, hl), low, high), np.clip(best(g - gl, h - hl), low, high)
                gain = gl**2 / (hl + 1) + (g - gl) ** 2 / (h - hl + 1) - g**2 / (h + 1)
                gain[(hl < 1) | (h - hl < 1) | ((right - left) * directions[f] < 0)] = 0
                if gain[b := int(gain.argmax())] > top[0]:
                    top = (gain[b], f, e[b], (left[b] + right[b]) / 2)
            _, f, threshold[t, k], middle = top
            feature[t, k] = f
            to_left = x[rows, f] <= threshold[t, k]
            bounds = {-1: ((middle, high), (low, middle)), 0: ((low, high),) * 2, 1: ((low, middle), (middle, high))}[directions[f] if np.isfinite(threshold[t, k]) else 0]
            work += [(2 * k + 1, rows[to_left], *bounds[0]), (2 * k + 2, rows[~to_left], *bounds[1])]
    return Trees(feature, threshold, value, base, 0.0)


@F.pandas_udf(StructType([StructField(s, LongType()) for s in STATISTICS]))
def statistics(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([text_statistics(t) for t in texts], columns=STATISTICS, dtype="int64")


def train_quality(docs: DataFrame, labels: DataFrame, sample: int = 20_000, clean_kept: float = 0.995) -> Trees:
    """Train on at most ``sample`` labelled documents, chosen by a hash of their ids.

    A quarter of the sample stays out of the training. The score cut is lowered
    below even odds where needed to keep ``clean_kept`` of its good documents.
    Without labels of both kinds, the trees keep every document. Null texts count
    as empty; repeated rows count as often as they occur; only ``doc_id`` and
    ``text`` of ``docs`` are read.
    """
    docs = docs.select("doc_id", "text")
    chosen = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL").select(F.col("doc_id").alias("labelled_id"), "quality")
    chosen = F.broadcast(chosen.orderBy(F.xxhash64("labelled_id"), "quality").limit(sample))  # at most `sample` rows
    rows = docs.join(chosen, docs["doc_id"] == chosen["labelled_id"]).select("labelled_id", "quality", statistics(text_or_empty()).alias("s"))
    seen = rows.select("labelled_id", "quality", "s.*").toPandas().sort_values(["labelled_id", "quality"], ignore_index=True)
    x, y, out = features(seen), seen["quality"].to_numpy("float64"), np.arange(len(seen)) % 4 == 0
    trees = fit_trees(x[~out], y[~out], list(FEATURES.values()))
    good = np.sort(trees.score(x[out & (y == 1)]))
    cut = min(trees.cut, good[int(len(good) * (1 - clean_kept))] - 1e-9) if len(good) else trees.cut
    return Trees(trees.feature, trees.threshold, trees.value, trees.base, cut)


def judge_quality(docs: DataFrame, trees: Trees) -> DataFrame:
    """``docs`` plus a struct column ``quality``: the statistics, ``base_failed``, ``score`` and ``kept``.

    The base rules reject texts under 50 words and texts with over half of
    their words in repeated windows. A null text has no words. An existing
    column ``quality`` is replaced; all others and repeated rows pass unchanged.
    """
    fields = ", ".join(f"{s} long" for s in STATISTICS)

    @F.pandas_udf(f"{fields}, base_failed boolean, score double, kept boolean")
    def judged(texts: pd.Series) -> pd.DataFrame:
        s = pd.DataFrame([text_statistics(t) for t in texts], columns=STATISTICS, dtype="int64")
        failed = (s["n_words"] < 50) | (100 * s["n_repeat_words"] > 50 * s["n_words"])
        score = trees.score(features(s))
        return s.assign(base_failed=failed, score=score, kept=~failed & (score >= trees.cut))

    return docs.withColumn("quality", judged(text_or_empty()))


def keep_good(docs: DataFrame, trees: Trees) -> DataFrame:
    """The rows of ``docs`` that pass the base rules and the trees, with their own columns only."""
    verdict = free_name(docs, "quality_verdict")
    judged = judge_quality(docs.select(F.struct("*").alias(verdict), F.col("text")), trees)
    return judged.filter("quality.kept").select(f"{verdict}.*")
