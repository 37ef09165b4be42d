"""Upload folders: receipt files read by path, once or as they keep arriving.

Shops drop CSV files and workbooks anywhere below a folder. A folder can be read at once, giving the
tables that the parsers take, or landed as a stream. Spark's own checkpoint then remembers which
files were landed, and its file sink makes a batch visible as a whole, so every file lands once
and completely, however often the job stops.
"""

from __future__ import annotations

import posixpath
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.session import ship_package
from tillroll.sources import csv_uploads as cu
from tillroll.sources import workbooks as wb

_FILE = "path string, modificationTime timestamp, length long, content binary"
LANDED_FIELDS = ["shop", "receipt_no", "receipt_time", "product_id", "promo_a", "promo_b", "net_value", "year_month"]


def _uploads(files: DataFrame, folder: str) -> DataFrame:
    """Files with the columns of the upload tables; paths are relative to ``folder``."""
    root = posixpath.normpath(re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:/*", "", folder)).strip("/") + "/"
    found = F.locate(root, F.col("path"))
    # Spark resolves a folder such as "../uploads" itself; its files keep their whole paths.
    below = F.when(found > 0, F.substring("path", found + len(root), F.length("path"))).otherwise(F.col("path"))
    return files.select(below.alias("path"),
                        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"), "length", "content")


def read_upload_folder(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """All files at any depth below ``folder``: path, modified_at, length, content (binary)."""
    return _uploads(spark.read.format("binaryFile").option("recursiveFileLookup", True)
                    .option("pathGlobFilter", pattern).load(folder), folder)


def stream_upload_folder(spark: SparkSession, folder: str, pattern: str = "*", files_per_batch: int = 1000,
                         max_age: str = "36500d") -> DataFrame:
    """The same files as a stream, which goes on with those that appear later.

    Files with a modification time more than ``max_age`` before the latest one seen are ignored. A
    shorter age lets Spark forget old files and so keeps its list of known ones small.
    """
    return _uploads(spark.readStream.format("binaryFile").schema(_FILE).option("recursiveFileLookup", True)
                    .option("pathGlobFilter", pattern).option("maxFilesPerTrigger", files_per_batch)
                    .option("maxFileAge", max_age).load(folder), folder)


def csv_records(files: DataFrame) -> DataFrame:
    """Every record of CSV uploads: source, path, record, eight fields, and reason and raw if unreadable."""
    parsed = cu.parse_receipt_csv(files.withColumn("content", F.col("content").cast("string")))
    return parsed.select(F.lit("csv").alias("source"), "path", "record", *LANDED_FIELDS, "reason",
                         F.when(F.col("reason").isNotNull(), F.col("raw")).alias("raw"))


def workbook_records(files: DataFrame) -> DataFrame:
    """Every row of workbook uploads in the same form; an unreadable workbook is one row with a reason."""
    ship_package(files.sparkSession)
    decoded = files.select("path", "content").mapInPandas(wb.decode_batches, wb.DECODED_SCHEMA)
    return wb.typed_rows(decoded).select(
        F.lit("workbook").alias("source"), "path", F.col("sheet_row").alias("record"), *LANDED_FIELDS,
        F.when(F.col("error").isNotNull(), F.lit("unreadable")).alias("reason"), F.col("error").alias("raw"))


def start_landing(records: DataFrame, out: str, checkpoint: str, available_now: bool = True,
                  interval: str = "1 minute") -> StreamingQuery:
    """Land streamed ``csv_records`` or ``workbook_records`` in ``out``.

    Rows that could be read and the quarantine are written together, so that a file's rows
    always appear in one commit. With ``available_now`` the query ends when it has caught up.
    """
    writer = (records.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start(out)


def landed_lines(records: DataFrame) -> DataFrame:
    """The receipt lines among landed records."""
    return records.where("reason is null").drop("reason", "raw")


def landed_quarantine(records: DataFrame) -> DataFrame:
    """CSV records and workbooks that could not be read: source, path, record, reason, raw."""
    return records.where("reason is not null").select("source", "path", "record", "reason", "raw")
