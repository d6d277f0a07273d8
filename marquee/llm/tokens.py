"""Token ids of whole texts under a byte-level BPE vocabulary, by a whole-token shortcut.

Most words of a corpus are single vocabulary entries. ``prove_whole_tokens``
finds once, on the driver, which vocabulary strings encode alone as one token.
Workers then look those up and run the merge procedure only for the rest.
Results equal ``tokenizers.Tokenizer.encode(text, add_special_tokens=False)``,
also for special strings inside texts, which count as their own single token.
"""

from __future__ import annotations

import functools
import json
import unicodedata
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marquee.llm.common import text_or_empty

# The split pattern of byte-level BPE vocabularies of this family.
PRETOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# No pre-token reaches over a single space between two visible characters.
WORD_GAP = regex.compile(r"(?<=\S) (?=\S)")
# Characters of a text that are encoded at a time.
BLOCK_CHARS = 1_000_000


@dataclass(frozen=True)
class Vocabulary:
    """What workers need: the library's JSON, merge ranks and the proven whole tokens."""

    tokenizer_json: str
    ranks: dict[bytes, int]
    whole: dict[str, int]
    special: dict[str, int]


def byte_alphabet() -> dict[str, int]:
    """Byte for each character that byte-level vocabularies write it with."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def prove_whole_tokens(path: str) -> Vocabulary:
    """Read a tokenizer file and keep the vocabulary strings that encode alone as one token."""
    with open(path, encoding="utf-8") as file:
        text = file.read()
    spec, tokenizer = json.loads(text), Tokenizer.from_str(text)
    split, model = spec["pre_tokenizer"] or {}, spec["model"]
    if split.get("type") != "ByteLevel" or split.get("add_prefix_space") or spec["normalizer"] or model["type"] != "BPE":
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"]):
        raise ValueError(f"{path} has special tokens that take in neighbouring characters")
    alphabet = byte_alphabet()
    ranks = {bytes(alphabet[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"{path} does not number its tokens in merge order")
    strings = []
    for token in ranks:
        try:
            strings.append(token.decode("utf-8"))
        except UnicodeDecodeError:
            continue
    encoded = tokenizer.encode_batch(strings, add_special_tokens=False)
    whole = {s: e.ids[0] for s, e in zip(strings, encoded, strict=True) if len(e.ids) == 1}
    return Vocabulary(text, ranks, whole, special)


@functools.cache
def careful_characters() -> np.ndarray:
    """For each code point, whether it needs the careful path: unusual white space, and
    characters that newer Unicode versions define, on which libraries disagree."""
    careful = np.array([unicodedata.category(chr(c)) == "Cn" for c in range(0x110000)])
    careful[[ord(c) for c in regex.findall(r"[^\S \n]", "".join(map(chr, range(0x3100))))]] = True
    return careful


class Encoder:
    """Encodes and counts the tokens of whole texts."""

    def __init__(self, vocabulary: Vocabulary):
        self.special = vocabulary.special
        names = sorted(map(regex.escape, self.special), key=len, reverse=True)
        self.special_pattern = regex.compile(f"({'|'.join(names)})") if names else None
        # Words that are one token where a space precedes them.
        self.whole_words = frozenset(s[1:] for s in vocabulary.whole if s[0] == " " and " " not in s[1:])
        self.library = Tokenizer.from_str(vocabulary.tokenizer_json)
        self.merges = tiktoken.Encoding("merges", pat_str=PRETOKEN, mergeable_ranks=vocabulary.ranks, special_tokens={})
        self.careful = careful_characters()

    def encode(self, text: str) -> array:
        """The ids of a whole text, as unsigned 32-bit numbers."""
        ids = array("I")
        for part, special in self.parts(text):
            ids.extend([self.special[part]] if special else self.merge(part))
        return ids

    def count(self, text: str) -> int:
        """How many ids ``encode`` gives, found without merging words that are whole tokens."""
        return sum(1 if special else self.count_part(part) for part, special in self.parts(text))

    def parts(self, text: str) -> Iterator[tuple[str, bool]]:
        """The text in blocks that tokens don't cross; True marks special strings."""
        split = self.special_pattern and any(s in text for s in self.special)
        for i, part in enumerate(self.special_pattern.split(text) if split else [text]):
            start = 0
            while i % 2 == 0 and len(part) - start > BLOCK_CHARS and (gap := WORD_GAP.search(part, start + BLOCK_CHARS)):
                yield part[start : gap.start()], False
                start = gap.start()
            yield part[start:], i % 2 == 1

    def merge(self, text: str) -> list[int]:
        if self.careful[np.frombuffer(text.encode("utf-32-le"), "<u4")].any():
            return self.library.encode(text, add_special_tokens=False).ids
        return self.merges.encode_ordinary(text)

    def count_part(self, text: str) -> int:
        plain = not ("  " in text or " \n" in text or "\n " in text or text[:1] == " " or text[-1:] == " ")
        first, *words = text.split(" ") if plain else WORD_GAP.split(text)
        rest = [w for w in words if w not in self.whole_words]
        return len(words) - len(rest) + len(self.merge(" ".join([first, *rest])))


class SharedEncoder:
    """A broadcast vocabulary; each Python worker builds one encoder from it and keeps it."""

    built: dict[int, Encoder] = {}

    def __init__(self, spark, tokenizer_path: str):
        self.vocabulary = spark.sparkContext.broadcast(prove_whole_tokens(tokenizer_path))
        self.key = hash(self.vocabulary.value.tokenizer_json)

    def get(self) -> Encoder:
        if self.key not in self.built:
            self.built[self.key] = Encoder(self.vocabulary.value)
        return self.built[self.key]


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    A null text counts as empty. Columns of these names are replaced; all
    others, and repeated rows, pass unchanged. Texts are never cut.
    """
    shared = SharedEncoder(docs.sparkSession, tokenizer_path)

    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        return pd.Series(map(shared.get().count, texts), dtype="int64")

    counted = docs.withColumn("n_bytes", F.octet_length(text_or_empty()).cast("long"))
    return counted.withColumn("n_tokens", tokens(text_or_empty())).withColumn("over_limit", F.col("n_tokens") > limit)
