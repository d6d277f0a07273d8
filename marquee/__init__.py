"""marquee: film-chart and trending-feed analytics on Spark.

The package turns landed trending-feed API responses and scraped daily
box-office chart pages into typed daily snapshots, ranks films and
distributors, computes dashboard figures and exports search documents.
Every step is a DataFrame transformation, so Catalyst plans it and the
work is spread over the cluster; I/O happens only at the edges.

Layout:

* ``functions``  - Column -> Column helpers (text, numbers, dates, HTML, URLs, JSON).
* ``sources``    - landed tables, the lake layout, raw JSON/CSV files, feed and page extraction.
* ``operators``  - DataFrame -> DataFrame steps: formatting, rankings, matching,
  data-quality reports, histories, link walks, dashboards, search documents.
* ``plans``      - the daily, backfill and end-to-end refresh jobs that write the lake.
* ``streaming``  - Structured Streaming versions of the incremental steps.
* ``jobs``       - one callable per named job taking ``(spark, landing_folder)``.
"""

__version__ = "0.1.0"
