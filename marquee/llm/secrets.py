"""Secrets in documents, in DataFrame operations only.

Some strings are secrets by their form: values assigned to a password or token,
access identifiers and long hexadecimal keys. Others are weak candidates, as a user
name, a value called key or an address says little alone. These are reported only
where parts that complete each other lie close together in one paragraph, which is
found by joining parts on intervals of positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.common import bind, checkpointed, text_or_empty

_IS = r"""["']?\x20*[:=]\x20*["']?"""
ASSIGNED = rf"(?i)(password|passwd|secret|token|api_?key){_IS}([A-Za-z0-9+/_.=-]+)"
LEAST_ASSIGNED = 6
BLANK_LINES = r"\n[\x20\t\r]*\n"

# Kinds of spans in the order in which those that start together are listed. A run of
# characters as long as asked starts where the whole run does.
SECRET_FORMS = {"assign": ASSIGNED, "access": "AKIA[A-Z0-9]{16,}", "hex": "[0-9a-f]{24,}"}
WEAK_FORMS = {
    "login": rf"(?i)\b(?:user(?:_?name|_?id)?|login|account|client_?id){_IS}[A-Za-z0-9@+_.-]{{3,}}",
    "key": rf"(?i)(?:\b(?:pass|pwd|passphrase|auth|credentials?|key)|(?:access|private|secret|signing|shared|account)_?key){_IS}(?=[A-Za-z+/_.=-]*[0-9])(?=[0-9+/_.=-]*[A-Za-z])[A-Za-z0-9+/_.=-]{{8,}}",
    "endpoint": rf"(?i)\b(?:[a-z][a-z0-9+.-]{{1,20}}://[^\s\"'<>]+|(?:host(?:name)?|endpoint|server){_IS}[A-Za-z0-9.-]+(?::[0-9]+)?)",
}
KINDS = [*SECRET_FORMS, *WEAK_FORMS]
# What each kind is in a credential, and which other parts make a weak one worth reporting.
ROLES = {"assign": "secret", "access": "identifier", "login": "identifier", "key": "secret", "endpoint": "endpoint"}
REACH = 400


def matches_of(text: Column, pattern: str) -> Column:
    """All matches in order, each with the number of characters between it and the one before."""

    def with_gaps(found: Column) -> Column:
        gaps = F.transform(F.split(text, pattern, -1), lambda gap: F.char_length(gap))
        return F.when(F.size(found) > 0, F.arrays_zip(found.alias("found"), F.slice(gaps, F.lit(1), F.size(found)).alias("gap")))

    return bind(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), with_gaps)


def find_parts(docs: DataFrame) -> DataFrame:
    """``(row, doc_id, kind, start, stop, scope)`` of every match; rows without one have a single null kind.

    A scope is a paragraph of a document, numbered by the blank lines before it.
    """
    text = text_or_empty()
    forms = SECRET_FORMS | WEAK_FORMS
    found = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", text.alias("text"), *[matches_of(text, p).alias(k) for k, p in forms.items()])
    weak = F.coalesce(*[F.col(k) for k in WEAK_FORMS]).isNotNull()
    found = found.withColumn("break", F.when(weak, matches_of(F.col("text"), BLANK_LINES)))
    kinds = F.filter(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("matches")) for k in [*forms, "break"]]), lambda k: k["matches"].isNotNull())
    # Matches are few; what follows never reads the texts again.
    found = checkpointed(found.select("row", "doc_id", F.explode_outer(kinds).alias("of")))
    parts = found.select("row", "doc_id", "of.kind", F.posexplode_outer("of.matches").alias("nth", "match"))
    size = F.char_length("match.found")
    so_far = F.sum(F.col("match.gap") + size).over(Window.partitionBy("row", "kind").orderBy("nth"))
    parts = parts.withColumn("stop", so_far).withColumn("start", F.col("stop") - size)
    # A match of the assigned form counts only with a value of six characters or more.
    short = (F.col("kind") == "assign") & (F.char_length(F.regexp_extract("match.found", ASSIGNED, 2)) < LEAST_ASSIGNED)
    kind = F.when(~short, F.col("kind")).alias("kind")
    scope = F.count_if(F.col("kind") == "break").over(Window.partitionBy("row").orderBy("start"))
    return parts.select("row", "doc_id", kind, "start", "stop", scope.alias("scope"))


def linked_parts(parts: DataFrame) -> DataFrame:
    """The weak ones of ``parts`` that others within ``REACH`` characters in their paragraph complete.

    A key needs an identifier or an address, an identifier a secret, and an address both.
    Of all parts of one role in an interval of positions, the first and the last tell
    whether any is in reach, so no interval is compared in full.
    """
    roles = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
    parts = parts.filter(F.col("kind").isin(*ROLES)).select("*", roles[F.col("kind")].alias("role"), F.floor(F.col("start") / REACH).alias("cell"))
    others = parts.groupBy("row", "scope", "cell", F.col("role").alias("other")).agg(F.min("start").alias("first"), F.max("start").alias("last"))
    weak = parts.filter(F.col("kind").isin(*WEAK_FORMS)).withColumn("cell", F.explode(F.sequence(F.col("cell") - 1, F.col("cell") + 1)))
    near = F.least(F.abs(F.col("first") - F.col("start")), F.abs(F.col("last") - F.col("start"))) <= REACH
    met = weak.join(others, ["row", "scope", "cell"]).filter(near & (F.col("role") != F.col("other")))
    met = met.groupBy("row", "doc_id", "kind", "start", "stop", "role").agg(F.collect_set("other").alias("others"))
    has = lambda role: F.array_contains("others", role)
    enough = F.when(F.col("role") == "secret", has("identifier") | has("endpoint")).when(F.col("role") == "identifier", has("secret")).otherwise(has("secret") & has("identifier"))
    return met.filter(enough).drop("role", "others")


def scan_secrets(docs: DataFrame) -> DataFrame:
    """For every row of ``docs``: ``doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_linked``.

    ``spans`` lists all secrets as ``kind:start:end``, joined by commas and ordered by
    start and kind; positions count code points from 0, ends are exclusive.
    ``base_sha256`` digests the same list without the ``n_linked`` weak candidates.
    Null and empty texts have no spans; repeated rows are reported each; other
    columns are ignored.
    """
    parts = checkpointed(find_parts(docs))
    base = F.col("kind").isin(*SECRET_FORMS)
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    rows = parts.select("row", "doc_id", F.when(base, F.col("kind")).alias("kind"), "start", "stop").unionByName(linked_parts(parts))
    span = F.when(F.col("kind").isNotNull(), F.struct("start", order.alias("order"), "stop", "kind", base.alias("base")))
    found = rows.groupBy("row", "doc_id").agg(F.array_sort(F.collect_list(span)).alias("found"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    sure = F.filter("found", lambda s: s["base"])
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in SECRET_FORMS], F.sha2(listed(sure), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"), (F.size("found") - F.size(sure)).cast("long").alias("n_linked"))
