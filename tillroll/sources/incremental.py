"""Incremental landing of uploaded receipt CSV files, each file exactly once.

A landed table is a folder with two tables, the paths of loaded files and their parsed records, both
partitioned by batch, and a log of committed batches. A run picks the uploads whose path no
committed batch holds, in order of modified_at then path, and writes their paths and records as a
new batch, and only then appends the batch's commit record. A run that stops before the commit
leaves a batch that no reader sees, and the next run loads those files again, so every file is
either fully loaded or not at all.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.sources import csv_uploads as cu
from tillroll.sources.sinks import new_run_id

_COMMITS = "batch_id string, committed_at string, files long, rows long"
_PATHS = "path string"
_RECORDS = ("path string, record bigint, raw string, reason string, shop string, receipt_no string, receipt_time string, "
            "product_id bigint, promo_a string, promo_b string, net_value decimal(18,2), year_month string")


class IncrementalLoader:
    """Append-only landing of receipt CSV uploads into ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _landed(self, table: str, schema: str) -> DataFrame:
        """The rows of a table's committed batches. The log is joined, so no list of batches is gathered."""
        try:
            commits = self.spark.read.schema(_COMMITS).json(f"{self.root}/_commits")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(f"{schema}, batch_id string").parquet(f"{self.root}/{table}")
        return rows.join(commits.select("batch_id"), "batch_id", "left_semi").drop("batch_id")

    def loaded_paths(self) -> DataFrame:
        return self._landed("paths", _PATHS)

    def load(self, uploads: DataFrame, max_files: int | None = None) -> dict[str, int]:
        """Load the not yet loaded uploads (at most ``max_files`` of them) as one batch.

        Returns the number of files and rows committed by this run.
        """
        pending = uploads.select("path", "modified_at").join(self.loaded_paths(), "path", "left_anti")
        if max_files is not None:
            pending = pending.orderBy("modified_at", "path").limit(max_files)
        if pending.isEmpty():
            return {"files": 0, "rows": 0}
        batch_id = new_run_id()
        paths = f"{self.root}/paths/batch_id={batch_id}"
        pending.select("path").write.parquet(paths)
        chosen = self.spark.read.schema(_PATHS).parquet(paths)
        seen = Observation()
        (cu.parse_receipt_csv(uploads.join(chosen, "path", "left_semi"))
         .observe(seen, F.count_if(F.col("reason").isNull()).alias("rows"))
         .write.parquet(f"{self.root}/records/batch_id={batch_id}"))
        loaded = {"files": chosen.count(), "rows": seen.get["rows"]}
        self._commit(batch_id, **loaded)
        return loaded

    def _commit(self, batch_id: str, files: int, rows: int) -> None:
        now = dt.datetime.now(dt.timezone.utc).isoformat()
        (self.spark.createDataFrame([(batch_id, now, files, rows)], _COMMITS)
         .coalesce(1).write.mode("append").json(f"{self.root}/_commits"))

    def read(self) -> DataFrame:
        """The landed lines of all committed batches."""
        return cu.receipt_lines_from_csv(self._landed("records", _RECORDS))

    def quarantine(self) -> DataFrame:
        """The records of committed batches that did not parse."""
        return cu.quarantined_records(self._landed("records", _RECORDS))
