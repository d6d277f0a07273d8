"""The landing zone: tables as the fetchers and scrapers leave them.

A landing folder holds one Parquet dataset per table:

* ``feed_responses``   - HTTP responses of the trending endpoint;
* ``chart_pages``      - fetched chart pages;
* ``trending_records`` - raw feed records per run day;
* ``box_office_rows``  - raw chart rows per run day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDED_TABLES = ("feed_responses", "chart_pages", "trending_records", "box_office_rows")


def landed_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(landed_path(folder, name))
