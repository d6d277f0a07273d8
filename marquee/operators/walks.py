"""Following previous-day links between landed chart pages.

Each served page (HTTP 200) has at most one previous-day link, so the pages
form a functional graph: one outgoing edge per page at most. Page identity
ignores any ``ref`` query parameter.

* :func:`previous_page_walk` follows up to three links from every page, with
  one equi-join per hop, like the scraper gathering a run's four chart days.
* :func:`chain_summary` follows links without limit using pointer doubling:
  every round doubles the distance covered, and rounds end with the longest
  chain, so their number grows with the logarithm of its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.urls import drop_query_param
from marquee.session import checkpoint_root
from marquee.sources.pages import page_links

PREVIOUS_LINK_TEXT = "Previous day"
WALK_PAGES = 4
ROWS_PER_TASK = 100_000


def _page_key(url):
    return drop_query_param(url, "ref")


def previous_edges(pages: DataFrame) -> DataFrame:
    """``(url, next_url)`` for every served page; ``next_url`` is NULL when the link leads nowhere.

    The previous link is the first link whose text is exactly 'Previous day';
    it leads somewhere only if its target denotes a served page.
    """
    served = pages.where(F.col("http_status") == 200).select("url", "html")
    keyed = served.select("url", _page_key(F.col("url")).alias("key"))
    by_key = keyed.groupBy(F.col("key").alias("_target_key")).agg(F.min("url").alias("next_url"))
    prev = (page_links(served).where(F.col("text") == PREVIOUS_LINK_TEXT)
                              .groupBy("url").agg(F.min_by("target", "position").alias("target")))
    return (keyed.join(prev, "url", "left")
                 .join(by_key, _page_key(F.col("target")) == F.col("_target_key"), "left")
                 .select("url", "next_url"))


def walk_from_edges(edges: DataFrame, pages: int = WALK_PAGES) -> DataFrame:
    """``(seed_url, hop, url)`` for walks of up to ``pages`` pages that never revisit a page, under any of its URLs."""
    edges = edges.select(F.col("url").alias("_from"), "next_url")
    step = edges.select(F.col("_from").alias("seed_url"), F.lit(0).alias("hop"),
                        F.col("_from").alias("url"), F.array(_page_key(F.col("_from"))).alias("_seen"))
    hops = [step]
    for hop in range(1, pages):
        step = (step.join(edges, step.url == edges._from, "inner")
                    .where(F.col("next_url").isNotNull() & ~F.array_contains("_seen", _page_key(F.col("next_url"))))
                    .select("seed_url", F.lit(hop).alias("hop"), F.col("next_url").alias("url"),
                            F.array_append("_seen", _page_key(F.col("next_url"))).alias("_seen")))
        hops.append(step)
    walk = hops[0]
    for h in hops[1:]:
        walk = walk.unionByName(h)
    return walk.select("seed_url", F.col("hop").cast("int"), "url")


def previous_page_walk(pages: DataFrame, max_pages: int = WALK_PAGES) -> DataFrame:
    """From every served page, the pages reached by following previous-day links.

    Links are read from the pages once and checkpointed; the hops join only them.
    """
    checkpoint_root(pages.sparkSession)
    return walk_from_edges(previous_edges(pages).checkpoint(), max_pages)


def walked_chart_rows(walk: DataFrame, rows: DataFrame) -> DataFrame:
    """The extracted chart rows of every page of every walk, under its seed and hop."""
    return (walk.join(rows.select("url", "row_index", "rank", "title", "distributor", "total_revenue",
                                  "date_total_revenue", "theatre_count"), "url", "inner")
                .select("seed_url", "hop", "url", "row_index", "rank", "title", "distributor",
                        "total_revenue", "date_total_revenue", "theatre_count"))


def _compacted(df: DataFrame) -> DataFrame:
    """``df`` in the checkpoint folder, read by one task for every ``ROWS_PER_TASK`` rows, as link tables are small."""
    df = df.checkpoint()
    return df.coalesce(1 + df.count() // ROWS_PER_TASK)


def chain_summary(edges: DataFrame) -> DataFrame:
    """For every URL: the number of distinct pages its unlimited walk visits, and the last one's URL.

    A walk ends at a page without a usable link, or just before it would return to
    a page, under any of its URLs. ``next_url`` names a page by its smallest URL.

    With one link of every cycle cut, the links form trees. A page is placed in its tree
    by its distance to the root, so lengths of walks are differences of such distances.
    """
    checkpoint_root(edges.sparkSession)
    links = _compacted(edges.select("url", _page_key(F.col("url")).alias("key"), "next_url"))
    cycles = _cycles(links)
    sizes = cycles.groupBy(F.col("cut").alias("root")).agg(F.count("*").alias("cycle_len"))
    places, jumps = _places(links, cycles)
    before = links.join(cycles, F.col("url") == F.col("node"), "left_semi").select(F.col("next_url").alias("_page"), F.col("url").alias("_before"))

    def place(prefix: str) -> DataFrame:
        return places.select(*[F.col(c).alias(f"{prefix}_{c}") for c in ("node", "height", "root", "entry")])

    # ``next`` is the second page of the walk, ``own`` the first one under the URL by which links reach it.
    own = links.groupBy("key").agg(F.min("url").alias("own"))
    walks = (links.join(own, "key").join(place("next"), F.col("next_url") == F.col("next_node"), "left")
                  .join(place("own"), F.col("own") == F.col("own_node"))
                  .join(places.select(F.col("node").alias("_entry"), F.col("height").alias("entry_height")), F.col("next_entry") == F.col("_entry"), "left")
                  .join(sizes, F.col("next_root") == F.col("root"), "left"))
    walks = _compacted(walks.select("url", "next_url", "own", "next_height", "next_root", "next_entry", "own_height", "own_root", "own_entry", "entry_height", "cycle_len"))

    # Walks that may come back to their first page on the way to the root: the page just before it.
    back = walks.where("next_root = own_root AND next_height > own_height")
    back = _follow(back.select("url", "own", F.col("next_url").alias("at"), (F.col("next_height") - F.col("own_height") - 1).alias("steps")), jumps)
    back = back.join(links.select(F.col("url").alias("at"), "next_url"), "at").where("next_url = own").select("url", F.col("at").alias("back_at"))

    returns = (F.col("own_entry") == F.col("own")) & (F.col("own_root") == F.col("next_root"))
    turn = F.when(returns, F.col("own")).otherwise(F.col("next_entry"))
    walks = walks.join(back, "url", "left").join(before, turn == F.col("_page"), "left")
    stays = F.col("next_url").isNull() | (F.col("next_url") == F.col("own"))
    further = (F.when(stays, 0).when(F.col("back_at").isNotNull(), F.col("next_height") - F.col("own_height"))
                .when(returns, F.col("next_height") + F.col("cycle_len") - F.col("own_height"))
                .when(F.col("next_entry").isNotNull(), F.col("next_height") - F.col("entry_height") + F.col("cycle_len"))
                .otherwise(F.col("next_height")))
    last = F.when(stays, F.col("url")).otherwise(F.coalesce("back_at", "_before", "next_root"))
    return walks.select("url", (further + 1).cast("long").alias("chain_length"), last.alias("last_url"))


def _cycles(links: DataFrame) -> DataFrame:
    """``(node, cut)`` for every URL on a cycle, where ``cut`` is the smallest URL of the cycle.

    Each round doubles the distance of the jumps. URLs whose walk ends drop out, and
    once jumps lead to as many URLs as in the round before, all of those lie on cycles.
    """
    state, ends = links.where("next_url IS NOT NULL").select(F.col("url").alias("node"), F.col("next_url").alias("nxt"), F.col("url").alias("low")), None
    while True:
        other = state.select(F.col("node").alias("_n"), F.col("nxt").alias("_nxt"), F.col("low").alias("_low"))
        state = _compacted(state.join(other, F.col("nxt") == F.col("_n"))
                                .select("node", F.col("_nxt").alias("nxt"), F.least("low", "_low").alias("low"), (F.col("_low") < F.col("low")).alias("lower")))
        now, lower = state.agg(F.count_distinct("nxt"), F.coalesce(F.max("lower"), F.lit(False))).first()
        if now == 0 or (now == ends and not lower):
            return _compacted(state.join(state.select(F.col("nxt").alias("node")).distinct(), "node", "left_semi").select("node", F.col("low").alias("cut")))
        ends = now


def _places(links: DataFrame, cycles: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Every URL's place in its tree, and the jumps ``(node, nxt)`` over 1, 2, 4, ... links.

    A place is the number of pages up to the root, ``height``, the root, and the first page on a cycle, ``entry``.
    """
    state = links.join(cycles, F.col("url") == F.col("node"), "left").select(
        F.col("url").alias("node"), F.when(F.col("cut").isNull() | (F.col("cut") != F.col("url")), F.col("next_url")).alias("nxt"),
        F.lit(1).cast("long").alias("height"), F.col("url").alias("root"), F.when(F.col("cut").isNotNull(), F.col("url")).alias("entry"))
    state, jumps = _compacted(state), []
    while not state.where("nxt IS NOT NULL").isEmpty():
        jumps.append(state.select("node", "nxt"))
        other = state.select(*[F.col(c).alias(f"_{c}") for c in state.columns])
        state = _compacted(state.join(other, F.col("nxt") == F.col("_node"), "left").select(
            "node", F.col("_nxt").alias("nxt"), (F.col("height") + F.coalesce("_height", F.lit(0))).alias("height"),
            F.coalesce("_root", "root").alias("root"), F.coalesce("entry", "_entry").alias("entry")))
    return state.drop("nxt"), jumps


def _follow(walkers: DataFrame, jumps: list[DataFrame]) -> DataFrame:
    """``walkers`` with ``at`` moved on by ``steps`` links."""
    walkers = _compacted(walkers)
    if walkers.isEmpty():
        return walkers
    for i, jump in enumerate(jumps):
        takes = F.shiftright("steps", i).bitwiseAND(1) == 1
        moved = walkers.join(jump, F.when(takes, F.col("at")) == F.col("node"), "left")
        walkers = _compacted(moved.select("url", "own", F.coalesce("nxt", "at").alias("at"), "steps"))
    return walkers


def section_chains(pages: DataFrame) -> DataFrame:
    """Chain length and last page of the unlimited previous-day walk from every served page."""
    return chain_summary(previous_edges(pages))
