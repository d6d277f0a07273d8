"""Tables with one row per key that new rows are merged into, part by part.

A table is cut into parts by a column of its key. A merge reads the parts that the
new rows belong to, writes their new state beside the old one and then adds one
small file that names where each part lies. So readers see a merge as a whole or
not at all, parts without new rows are never touched, and a merge that stopped
half-way can simply be repeated.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.published import SmallFiles

PART, RUN = "part", "run"


class MergedTable:
    """``path`` holds rows of ``schema``; ``part`` is a text column that depends on the key alone.

    ``reduce`` turns rows into one per key. It must give the same result for the rows
    themselves and for any earlier results in place of them. One writer at a time.
    """

    def __init__(self, path: str, schema: str, part: Column, reduce: Callable[[DataFrame], DataFrame]):
        self.path, self.schema, self.part, self.reduce = path.rstrip("/"), schema, part, reduce

    def _runs(self, spark: SparkSession) -> tuple[SmallFiles, list[str], dict[str, str]]:
        files = SmallFiles(spark, f"{self.path}/parts")
        names = files.names()
        return files, names, json.loads(files.read(names[-1])) if names else {}

    def _read(self, spark: SparkSession, runs: dict[str, str]) -> DataFrame:
        if not runs:
            return spark.createDataFrame([], self.schema)
        # Merges may leave many parts in one folder, so their folders are given by name.
        paths = [f"{self.path}/rows/{RUN}={run}/{PART}={part}" for part, run in runs.items()]
        return spark.read.schema(self.schema).option("basePath", f"{self.path}/rows").parquet(*paths).drop(PART, RUN)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, self._runs(spark)[2])

    def merge(self, rows: DataFrame) -> None:
        """Merge ``rows`` into the table; merging them again changes nothing."""
        spark = rows.sparkSession
        files, names, runs = self._runs(spark)
        reduced = self.reduce(rows)
        touched = [part for (part,) in reduced.select(self.part).distinct().collect()]
        if not touched:
            return
        current = self._read(spark, {part: run for part, run in runs.items() if part in set(touched)})
        merged = self.reduce(current.unionByName(reduced)).withColumn(PART, self.part)
        run = f"r{uuid.uuid4().hex}"
        merged.repartition(F.col(PART)).write.partitionBy(PART).parquet(f"{self.path}/rows/{RUN}={run}")
        if not files.add(f"{len(names):08d}.json", json.dumps(runs | dict.fromkeys(touched, run))):
            raise RuntimeError(f"another merge into {self.path} finished first; merge these rows again")
