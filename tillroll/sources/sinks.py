"""Publishing results: keyed tables and single CSV files.

Keyed tables
    A keyed table holds one row per key and each publication replaces its
    whole content. A ``KeyedStore`` is a folder of such tables. Every
    publication writes each table into a new version folder and then appends
    one commit record naming the run; readers resolve a table through the
    latest commit. A publication that stops before its commit leaves the
    previous tables in place, and several tables published together change
    together, so readers never see a mix of two runs. Nothing is deleted:
    older versions stay until an operator removes them.

    Other storage (for instance a Cassandra table through its Spark connector)
    is reached with ``format`` and ``options``; such a write replaces the table
    with ``mode('overwrite')`` and needs the caller's ``confirm_replace``. The
    Cassandra connector also needs its own option ``confirm.truncate``.

CSV files
    ``write_single_csv`` writes one part file with a header into a directory,
    quoting by RFC 4180 (a quote inside a field is doubled), keeping leading
    and trailing spaces, and sorting the rows inside the single partition.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.session import in_parallel

COMMIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("committed_at", T.StringType()),
    T.StructField("tables", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("rows", T.LongType())]))),
])

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


class NullKeyError(ValueError):
    """Raised when rows with a null key are offered to a keyed table."""


class ReplaceNotConfirmedError(RuntimeError):
    """Raised when a store's rows would be destroyed without the caller's consent."""


def null_key_rows(df: DataFrame, key: list[str]) -> DataFrame:
    """Rows whose key has a null component."""
    cond = F.lit(False)
    for k in key:
        cond = cond | F.col(k).isNull()
    return df.where(cond)


def one_row_per_key(df: DataFrame, key: list[str]) -> DataFrame:
    """Keep one row per key, deterministically the smallest by the other columns."""
    others = [c for c in df.columns if c not in key]
    if not others:
        return df.select(*key).distinct()
    kept = F.min(F.struct(*[F.col(c) for c in others])).alias("__row")
    return df.groupBy(*key).agg(kept).select(*key, *[F.col(f"__row.{c}").alias(c)
                                                     for c in others]).select(*df.columns)


def new_run_id() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


class KeyedStore:
    """A folder of keyed tables published atomically by commit records."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _version_path(self, name: str, run_id: str) -> str:
        return f"{self.root}/{name}/_versions/{run_id}"

    def _commit_path(self) -> str:
        return f"{self.root}/_commits"

    def commits(self) -> DataFrame:
        """All commit records, newest first (empty when nothing was published)."""
        path = self._commit_path()
        try:
            log = self.spark.read.schema(COMMIT_SCHEMA).json(path)
            log.limit(1).collect()
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], COMMIT_SCHEMA)
            raise
        return log.orderBy(F.desc("committed_at"), F.desc("run_id"))

    def publish(self, tables: dict[str, tuple[DataFrame, list[str]]],
                run_id: str | None = None, checked: bool = False) -> dict[str, int]:
        """Replace each named table by its DataFrame, all in one commit.

        Each value is (rows, key). A null key is an error; duplicate keys keep
        one row. ``checked=True`` states that the caller already removed null
        keys and that keys are unique, which skips both checks. Returns the
        rows written per table.
        """
        run_id = run_id or new_run_id()
        written = self.stage(tables, run_id, checked)
        self.commit(run_id, written)
        return written

    def stage(self, tables: dict[str, tuple[DataFrame, list[str]]], run_id: str,
              checked: bool = False) -> dict[str, int]:
        """Write the tables of a run, as ``publish`` does, for a later ``commit``."""
        def write(item: tuple[str, tuple[DataFrame, list[str]]]) -> tuple[str, int]:
            name, (df, key) = item
            rows = df
            if not checked:
                if null_key_rows(df, key).limit(1).count():
                    raise NullKeyError(f"table {name!r} has rows with a null key {key}")
                rows = one_row_per_key(df, key)
            seen = Observation()
            rows = rows.observe(seen, F.count(F.lit(1)).alias("rows"))
            rows.write.mode("errorifexists").parquet(self._version_path(name, run_id))
            return name, seen.get["rows"]

        return dict(in_parallel(write, tables.items()))

    def staged(self, name: str, run_id: str) -> DataFrame:
        """What a run wrote for a table, committed or not."""
        return self.spark.read.parquet(self._version_path(name, run_id))

    def commit(self, run_id: str, written: dict[str, int]) -> None:
        """Make the staged tables of a run current, all at once."""
        now = _dt.datetime.now(_dt.timezone.utc).isoformat()
        record = [(run_id, now, [(n, r) for n, r in written.items()])]
        (self.spark.createDataFrame(record, COMMIT_SCHEMA).coalesce(1)
         .write.mode("append").json(self._commit_path()))

    def current_run(self, name: str) -> str | None:
        """The run whose version of ``name`` is current."""
        row = (self.commits().where(F.exists("tables", lambda t: t["name"] == name))
               .select("run_id").first())
        return None if row is None else row["run_id"]

    def read(self, name: str) -> DataFrame:
        """The current content of a table."""
        run_id = self.current_run(name)
        if run_id is None:
            raise FileNotFoundError(f"no published version of table {name!r} in {self.root}")
        return self.staged(name, run_id)


def write_keyed_table(df: DataFrame, root: str, name: str, key: list[str],
                      fmt: str = "parquet", options: dict[str, str] | None = None,
                      confirm_replace: bool = False) -> int:
    """Replace a keyed table with ``df`` (one row per key, null keys rejected).

    ``fmt='parquet'`` publishes into a ``KeyedStore`` at ``root``, which keeps earlier versions; any
    other format is written as ``replace_in_store`` does.
    """
    if fmt == "parquet":
        return KeyedStore(df.sparkSession, root).publish({name: (df, key)})[name]
    return replace_in_store(df, name, key, fmt, options or {}, confirm_replace)


def replace_in_store(df: DataFrame, name: str, key: list[str], fmt: str, options: dict[str, str],
                     confirm_replace: bool = False) -> int:
    """Replace all rows of a store that Spark writes by the name of its format; returns the rows written.

    The store's earlier rows are lost, so ``confirm_replace`` must be true. Otherwise, or if a key
    is null, an error is raised and the store stays as it is.
    """
    if not confirm_replace:
        raise ReplaceNotConfirmedError(f"writing {name!r} destroys the rows that its {fmt} store holds; "
                                       "pass confirm_replace=True to allow it")
    if null_key_rows(df, key).limit(1).count():
        raise NullKeyError(f"table {name!r} has rows with a null key {key}")
    # Counted while written: afterwards the input may be gone, if it was read from this table.
    seen = Observation()
    rows = one_row_per_key(df, key).observe(seen, F.count(F.lit(1)).alias("rows"))
    rows.write.format(fmt).options(**options).mode("overwrite").save()
    return seen.get["rows"]


def read_keyed_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet",
                     options: dict[str, str] | None = None) -> DataFrame:
    """Read the current content of a keyed table."""
    if fmt == "parquet":
        return KeyedStore(spark, root).read(name)
    return spark.read.format(fmt).options(**(options or {})).load()


def csv_form(df: DataFrame, arrays: str = "join", sep: str = ",") -> DataFrame:
    """Turn array columns into text for CSV export.

    ``arrays='join'`` joins the items with ``sep`` as the published reports do
    (a label holding the separator then reads back as two); ``arrays='json'``
    writes a JSON array, which reads back exactly.
    """
    if arrays not in ("join", "json"):
        raise ValueError("arrays must be 'join' or 'json'")
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.ArrayType):
            text = F.concat_ws(sep, F.col(f.name)) if arrays == "join" else F.to_json(f.name)
            cols.append(text.alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_single_csv(df: DataFrame, path: str, sort_by: list[str] | None = None,
                     mode: str = "overwrite") -> None:
    """Write ``df`` as one CSV file with a header into the directory ``path``.

    The directory is replaced (Spark's overwrite mode). Meant for small
    reports: all rows pass through one task. Arrays must be turned into text
    first, e.g. with ``tillroll.functions.joined``.
    """
    one = df.repartition(1)
    if sort_by:
        one = one.sortWithinPartitions(*sort_by)
    one.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a CSV directory written by ``write_single_csv`` with every column as text."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
