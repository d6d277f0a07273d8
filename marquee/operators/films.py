"""Films across both sources and all run days: daily earnings and the combined catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.cleansing import FORMATTED_BOX_OFFICE_SQL, FORMATTED_TRENDING_SQL
from marquee.operators.history import TRENDING_HISTORY_SQL, trending_days

RERELEASE = r"\n[0-9]{4} Re-release"
NOT_IN_WORDS = r"[^\p{L}\p{M}\p{Nd}]+"


def known_totals(box: DataFrame) -> DataFrame:
    return box.where("title IS NOT NULL AND date_total_revenue IS NOT NULL AND total_revenue IS NOT NULL")


def daily_earnings(box: DataFrame) -> DataFrame:
    """What each film earned from one chart day to the next, from its revenue to date.

    Run days land the same chart day several times and revise it. The latest run
    day with a figure counts, by its largest one, so differences are taken between
    settled totals only, and a film's earnings add up to its last total. Earnings
    can span several days, and a downward revision makes them negative.
    """
    settled = (known_totals(box).groupBy("date_total_revenue", "title").agg(F.max(F.struct("snapshot_day", "total_revenue")).alias("last"))
                    .select("date_total_revenue", "title", "last.total_revenue"))
    by_film = Window.partitionBy("title").orderBy("date_total_revenue")
    exact = F.col("total_revenue").cast("decimal(19,0)")
    before = F.coalesce(F.lag(exact).over(by_film), F.lit(0).cast("decimal(19,0)"))
    return settled.select("date_total_revenue", "title", "total_revenue", F.lag("date_total_revenue").over(by_film).alias("previous_day"),
                          (exact - before).cast("decimal(20,0)").alias("earned"))


def title_key(title: Column) -> Column:
    """Equal for titles that differ only in case, spacing, punctuation and re-release marks.

    A title without a letter or digit is equal only to itself.
    """
    key = F.lower(F.regexp_replace(F.regexp_replace(title, RERELEASE, ""), NOT_IN_WORDS, ""))
    return F.when(key == "", F.concat(F.lit("="), title)).otherwise(key)


def film_catalog(box: DataFrame, feed: DataFrame, history: DataFrame) -> DataFrame:
    """One row per charted film with its chart run and its rating in the trending feed.

    ``feed`` has the raw titles, ``history`` the current row of each film id. All
    ids that ever had an alike title, in either language, are candidates; the one
    released nearest to the film's first chart day is taken. Chart rows and feed
    titles are each reduced to one row per film before they meet.
    """
    charted = (box.where(F.col("title").isNotNull()).groupBy(title_key(F.col("title")).alias("key"))
                  .agg(F.min("title").alias("title"), F.array_sort(F.collect_set("distributor")).alias("distributors"),
                       F.min("date_total_revenue").alias("first_chart_day"), F.max("date_total_revenue").alias("last_chart_day"),
                       F.max("total_revenue").alias("max_total_revenue")))
    titles = feed.select("id", F.explode(F.array("title", "original_title")).alias("title")).where(F.col("title").isNotNull()).distinct()
    films = titles.select("id", title_key(F.col("title")).alias("key")).distinct().join(history.select("id", "release_date", "vote_average", "vote_count"), "id")
    distance = F.abs(F.datediff("release_date", "first_chart_day"))
    order = F.struct(distance.isNull().alias("unknown"), distance.alias("days"), "id", "vote_average", "vote_count")
    best = (charted.select("key", "first_chart_day").join(films, "key").groupBy("key")
                   .agg(F.count("*").alias("candidates"), F.min(order).alias("best")))
    return (charted.join(best, "key", "left")
                   .select("title", "distributors", "first_chart_day", "last_chart_day", "max_total_revenue",
                           F.coalesce("candidates", F.lit(0).cast("long")).alias("candidates"), "best.id", "best.vote_average", "best.vote_count"))


def market_share(box: DataFrame) -> DataFrame:
    """What each distributor's films earned in a month, and its share of what all earned.

    A film belongs to the distributor that its chart rows name on most chart days.
    The first chart day of all is left out, as its totals include earlier earnings.
    """
    named = (known_totals(box).where(F.col("distributor").isNotNull()).groupBy("title", "distributor")
                              .agg(F.count_distinct("date_total_revenue").alias("days")))
    owners = (named.groupBy("title").agg(F.min(F.struct((-F.col("days")).alias("order"), "distributor")).alias("most"))
                   .select("title", "most.distributor"))
    earnings = daily_earnings(box)
    first_day = known_totals(box).agg(F.min("date_total_revenue")).scalar()
    monthly = (earnings.where(F.col("date_total_revenue") > first_day).join(owners, "title", "left")
                       .groupBy(F.trunc("date_total_revenue", "month").alias("month"), "distributor")
                       .agg(F.sum("earned").cast("decimal(30,0)").alias("earned")))
    whole = F.sum("earned").over(Window.partitionBy("month")).cast("double")
    return monthly.withColumn("revenue_share", F.try_divide(F.col("earned").cast("double"), whole))


def trending_periods(trending: DataFrame) -> DataFrame:
    """Unbroken runs of feed days that hold a film, and the votes that it gained in them.

    Days without any feed don't end a run. Feed days are numbered; within a run, the
    number of the day and the film's own count of days grow alike.
    """
    votes = trending.groupBy("id", "snapshot_day").agg(F.max("vote_count").cast("decimal(20,0)").alias("votes"))
    # One row per calendar day, so a single task can number them.
    numbered = votes.select("snapshot_day").distinct().withColumn("day_number", F.row_number().over(Window.orderBy("snapshot_day")))
    own = F.row_number().over(Window.partitionBy("id").orderBy("snapshot_day"))
    periods = votes.join(numbered, "snapshot_day").withColumn("period", F.col("day_number") - own).groupBy("id", "period")
    gained = F.max_by("votes", "snapshot_day") - F.min_by("votes", "snapshot_day")
    return (periods.agg(F.min("snapshot_day").alias("first_day"), F.max("snapshot_day").alias("last_day"), F.count("*").alias("feed_days"),
                        gained.cast("decimal(20,0)").alias("votes_gained"))
                   .drop("period"))


def earnings_with_ratings(earnings: DataFrame, catalog: DataFrame, trending: DataFrame) -> DataFrame:
    """Daily earnings with the film's rating and popularity as the feed last showed them by that day.

    Feed rows and chart days of a film are put in one order of days, and each chart
    day takes the last feed row before it.
    """
    values = ("popularity", "vote_average", "vote_count")
    ids = catalog.where(F.col("id").isNotNull()).select(title_key(F.col("title")).alias("key"), "id")
    charted = earnings.select("date_total_revenue", "title", "earned", title_key(F.col("title")).alias("key")).join(ids, "key", "left")
    seen = trending_days(trending).select("id", F.col("snapshot_day").alias("day"), F.struct(F.col("snapshot_day").alias("feed_day"), *values).alias("feed"))
    matched = charted.where(F.col("id").isNotNull()).select("id", F.col("date_total_revenue").alias("day"), F.struct("title", "earned").alias("film"))
    until = Window.partitionBy("id").orderBy("day", F.col("film").isNotNull())
    both = (matched.unionByName(seen, allowMissingColumns=True)
                   .withColumn("feed", F.last("feed", ignorenulls=True).over(until.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
                   .where(F.col("film").isNotNull()))
    found = both.select(F.col("day").alias("date_total_revenue"), "film.title", "film.earned", "id", "feed.feed_day", *[f"feed.{v}" for v in values])
    return found.unionByName(charted.where(F.col("id").isNull()).drop("key"), allowMissingColumns=True)


# -- reference SQL (DuckDB dialect, over the landed tables as views) ---------------

DAILY_EARNINGS_SQL = f"""
WITH last_run AS (
  SELECT date_total_revenue, title, total_revenue,
         rank() OVER (PARTITION BY date_total_revenue, title ORDER BY snapshot_day DESC) AS age
  FROM ({FORMATTED_BOX_OFFICE_SQL})
  WHERE title IS NOT NULL AND date_total_revenue IS NOT NULL AND total_revenue IS NOT NULL),
settled AS (
  SELECT date_total_revenue, title, max(total_revenue) AS total_revenue FROM last_run WHERE age = 1 GROUP BY ALL)
SELECT date_total_revenue, title, total_revenue, lag(date_total_revenue) OVER film AS previous_day,
       CAST(total_revenue - coalesce(lag(total_revenue) OVER film, 0) AS DECIMAL(20, 0)) AS earned
FROM settled WINDOW film AS (PARTITION BY title ORDER BY date_total_revenue)
"""


def _title_key_sql(title: str) -> str:
    bare = rf"lower(regexp_replace(regexp_replace({title}, '\n[0-9]{{4}} Re-release', '', 'g'), '[^\p{{L}}\p{{M}}\p{{Nd}}]+', '', 'g'))"
    return f"CASE WHEN {bare} = '' THEN '=' || {title} ELSE {bare} END"


FILM_CATALOG_SQL = f"""
WITH charted AS (
  SELECT {_title_key_sql('title')} AS key, min(title) AS title,
         coalesce(list_sort(list(DISTINCT distributor) FILTER (distributor IS NOT NULL)), []) AS distributors,
         min(date_total_revenue) AS first_chart_day, max(date_total_revenue) AS last_chart_day,
         max(total_revenue) AS max_total_revenue
  FROM ({FORMATTED_BOX_OFFICE_SQL}) WHERE title IS NOT NULL GROUP BY 1),
titles AS (
  SELECT id, title FROM trending_records UNION SELECT id, original_title FROM trending_records),
candidates AS (
  SELECT DISTINCT {_title_key_sql('title')} AS key, id FROM titles WHERE title IS NOT NULL),
ranked AS (
  SELECT charted.*, history.id, vote_average, vote_count, count(history.id) OVER (PARTITION BY key) AS candidates,
         row_number() OVER (PARTITION BY key ORDER BY abs(release_date - first_chart_day) NULLS LAST, history.id) AS nth
  FROM charted LEFT JOIN candidates USING (key) LEFT JOIN ({TRENDING_HISTORY_SQL}) AS history ON history.id = candidates.id)
SELECT title, distributors, first_chart_day, last_chart_day, max_total_revenue, candidates, id, vote_average, vote_count
FROM ranked WHERE nth = 1
"""

MARKET_SHARE_SQL = f"""
WITH known AS (
  SELECT * FROM ({FORMATTED_BOX_OFFICE_SQL})
  WHERE title IS NOT NULL AND date_total_revenue IS NOT NULL AND total_revenue IS NOT NULL),
named AS (
  SELECT title, distributor, row_number() OVER (PARTITION BY title ORDER BY count(DISTINCT date_total_revenue) DESC, distributor) AS nth
  FROM known WHERE distributor IS NOT NULL GROUP BY title, distributor),
monthly AS (
  SELECT CAST(date_trunc('month', date_total_revenue) AS DATE) AS month, distributor, CAST(sum(earned) AS DECIMAL(30, 0)) AS earned
  FROM ({DAILY_EARNINGS_SQL}) LEFT JOIN (SELECT title, distributor FROM named WHERE nth = 1) USING (title)
  WHERE date_total_revenue > (SELECT min(date_total_revenue) FROM known) GROUP BY 1, 2)
SELECT month, distributor, earned, CAST(earned AS DOUBLE) / nullif(CAST(sum(earned) OVER (PARTITION BY month) AS DOUBLE), 0) AS revenue_share
FROM monthly
"""

TRENDING_PERIODS_SQL = f"""
WITH votes AS (SELECT id, snapshot_day, max(vote_count) AS votes FROM ({FORMATTED_TRENDING_SQL}) GROUP BY ALL),
runs AS (
  SELECT *, dense_rank() OVER (ORDER BY snapshot_day) - row_number() OVER (PARTITION BY id ORDER BY snapshot_day) AS period FROM votes)
SELECT id, min(snapshot_day) AS first_day, max(snapshot_day) AS last_day, count(*) AS feed_days,
       CAST(arg_max_null(votes, snapshot_day) - arg_min_null(votes, snapshot_day) AS DECIMAL(20, 0)) AS votes_gained
FROM runs GROUP BY id, period
"""

EARNINGS_WITH_RATINGS_SQL = f"""
WITH ids AS (SELECT {_title_key_sql('title')} AS key, id FROM ({FILM_CATALOG_SQL})),
charted AS (
  SELECT e.date_total_revenue, e.title, e.earned, ids.id
  FROM ({DAILY_EARNINGS_SQL}) AS e LEFT JOIN ids ON ids.key = {_title_key_sql('e.title')}),
feed AS (
  SELECT id, snapshot_day AS feed_day, popularity, vote_average, vote_count,
         row_number() OVER (PARTITION BY id, snapshot_day
           ORDER BY vote_count DESC NULLS LAST, popularity DESC NULLS LAST, vote_average DESC NULLS LAST,
                    original_title NULLS LAST, release_date NULLS LAST) AS nth
  FROM ({FORMATTED_TRENDING_SQL}))
SELECT date_total_revenue, title, earned, charted.id, feed_day, popularity, vote_average, vote_count
FROM charted ASOF LEFT JOIN (SELECT * FROM feed WHERE nth = 1) AS feed
  ON charted.id = feed.id AND date_total_revenue >= feed_day
"""
