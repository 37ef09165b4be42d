"""Publishing jobs: compute reports and write them as keyed tables and CSV files.

Each job writes under an output folder given by the caller:
``<out>/tables`` is a KeyedStore whose tables change together in one commit,
``<out>/csv/<run>/<name>.csv`` holds the single-file CSV reports of each run, and
``current_csv`` finds those that belong to the current tables. A job returns one
row per table with the number of rows written, and a rerun, also after a stop
at any point, leaves the same tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators import baskets as bk
from tillroll.operators import ratings as rt
from tillroll.operators import recommend as rc
from tillroll.operators import reports as rp
from tillroll.operators.catalog import catalog_load
from tillroll.operators.directory import shop_directory, shop_labels
from tillroll.operators.forecast import demand_signals, forecast_errors, forecast_month, month_name
from tillroll.operators.sales_table import unified_sales
from tillroll.operators.segments import segment_distances, segment_mixes, segment_shops
from tillroll.session import in_parallel
from tillroll.sources import csv_uploads as cu
from tillroll.sources import workbooks as wb
from tillroll.sources.sinks import KeyedStore, csv_form, new_run_id, replace_in_store, write_single_csv

# Declared columns, types and keys of the seven published result tables.
RESULT_TABLES: dict[str, tuple[str, list[str]]] = {
    "top10products": ("product_id bigint, amount bigint, description string", ["product_id"]),
    "busiesthourofday": ("hour string, amount bigint", ["hour"]),
    "top3popularcategoryproduct": ("category string", ["category"]),
    "mostpopulariteminabasket": ("id bigint, items array<string>, freq bigint", ["id"]),
    "ifthen": ("id bigint, antecedent array<string>, consequent array<string>, "
               "confidence double, lift double", ["id"]),
    "shoprecs": ("shop_id int, products string", ["shop_id"]),
    "itemrecs": ("product_id bigint, shops string", ["product_id"]),
}

SUMMARY_SCHEMA = "table_name string, row_count bigint"


def conform(df: DataFrame, name: str) -> DataFrame:
    """Cast a result to its declared schema; fails on a missing column."""
    ddl, _ = RESULT_TABLES[name]
    return df.to(T.StructType.fromDDL(ddl))


def publish_results(spark: SparkSession, out: str, results: dict[str, DataFrame],
                    csv_names: list[str], extras: dict[str, tuple[DataFrame, list[str]]]
                    | None = None, run_id: str | None = None) -> dict[str, int]:
    """Check, publish and export results; returns the rows written per result table.

    Every result is conformed to its declared schema and written once. Rows with
    a null key are counted into the table ``null_keys`` and left out. The CSV
    files are made from what was written, in a folder named after the run. One
    commit then makes the results, the ``extras`` (quarantines, errors) and the
    CSV files current.
    """
    store = KeyedStore(spark, f"{out}/tables")
    run_id = run_id or new_run_id()

    def write(item: tuple[str, DataFrame]) -> tuple[str, int, int]:
        name, df = item
        _, key = RESULT_TABLES[name]
        no_key = reduce(Column.__or__, [F.col(k).isNull() for k in key])
        seen = Observation()
        shaped = conform(df, name).observe(seen, F.count_if(no_key).alias("skipped"))
        # Results are unique per key by construction.
        rows = store.stage({name: (shaped.where(~no_key), key)}, run_id, checked=True)[name]
        if name in csv_names:
            write_single_csv(csv_form(store.staged(name, run_id)), f"{out}/csv/{run_id}/{name}.csv",
                             key, mode="errorifexists")
        return name, rows, seen.get["skipped"]

    done = in_parallel(write, results.items())
    skipped = spark.createDataFrame([(name, n) for name, _, n in done], "table_name string, rows bigint")
    others = store.stage({"null_keys": (skipped, ["table_name"]), **(extras or {})}, run_id, checked=True)
    written = {name: rows for name, rows, _ in done}
    store.commit(run_id, written | others)
    return written


def current_csv(spark: SparkSession, out: str, name: str) -> str:
    """The CSV file of a report, of the run whose tables are current."""
    return f"{out}/csv/{KeyedStore(spark, f'{out}/tables').current_run(name)}/{name}.csv"


def _error_table(scored: DataFrame) -> tuple[DataFrame, list[str]]:
    return rc.rmse(scored).select(F.lit("rmse").alias("metric"), "rmse", "pairs"), ["metric"]


def _summary(spark: SparkSession, written: dict[str, int], label: str = "table_name",
             ) -> DataFrame:
    return spark.createDataFrame(list(written.items()), f"{label} string, row_count bigint")


def sales_report_job(spark: SparkSession, uploads: DataFrame, catalog: DataFrame,
                     out: str) -> DataFrame:
    """Top products, busiest hours and top categories from uploaded CSV files.

    Unreadable records are published as the table ``quarantine``; a null hour
    is counted in ``null_keys`` and not written. Output: report, row_count.
    """
    parsed = cu.parse_receipt_csv(uploads).checkpoint(eager=True)
    quarantine = (cu.quarantined_records(parsed), ["path", "record"])
    lines = cu.receipt_lines_from_csv(parsed)
    products = catalog_load(catalog).checkpoint(eager=True)
    results = {
        "top10products": rp.top_products(lines, products, 10),
        "busiesthourofday": rp.busiest_hours(lines),
        "top3popularcategoryproduct": rp.top_categories(lines, products, 3, 10),
    }
    written = publish_results(spark, out, results, list(results), {"quarantine": quarantine})
    return _summary(spark, written, "report")


def market_basket_job(spark: SparkSession, uploads: DataFrame, catalog: DataFrame,
                      out: str, min_support: float = 0.001) -> DataFrame:
    """Frequent itemsets and association rules of uploaded receipts, one mining fit."""
    parsed = cu.parse_receipt_csv(uploads).checkpoint(eager=True)
    quarantine = (cu.quarantined_records(parsed), ["path", "record"])
    lines = cu.receipt_lines_from_csv(parsed)
    products = catalog_load(catalog)
    held = bk.baskets(lines, products).checkpoint(eager=True)
    itemsets, rules = bk.mine(held, min_support, 0.0)
    results = {"mostpopulariteminabasket": itemsets, "ifthen": rules}
    written = publish_results(spark, out, results, list(results), {"quarantine": quarantine})
    return _summary(spark, written)


def recommendation_job(spark: SparkSession, workbooks: DataFrame, out: str,
                       k: int = 10) -> DataFrame:
    """Fit the recommender on uploaded workbooks and publish shoprecs and itemrecs.

    The held-out RMSE is published as the table ``errors``. Output: table_name
    and row_count, the distinct train shops, respectively products.
    """
    decoded = wb.decode_workbooks(workbooks)
    quarantine = (wb.unreadable_workbooks(decoded), ["path"])
    lines = wb.receipt_lines_from_workbooks(decoded)
    split = rt.ratings_split(rt.shop_product_ratings(lines, "share")).checkpoint(eager=True)
    rec = rc.fit_recommender(split)
    results = {"shoprecs": rc.recommend_products(rec, k),
               "itemrecs": rc.recommend_shops(rec, k)}
    written = publish_results(spark, out, results, [],
                              {"quarantine": quarantine,
                               "errors": _error_table(rc.predictions(rec))})
    return _summary(spark, written)


def full_report_run(spark: SparkSession, lines: DataFrame, catalog: DataFrame,
                    out: str, run_id: str | None = None, scale: str = "mean") -> DataFrame:
    """All seven result tables from landed lines and the catalog, in one commit.

    One recommender fit (ratings on ``scale``, the shop-mean scale by default)
    and one itemset fit serve all tables. The five descriptive tables are also
    exported as CSV files, and the recommender's held-out RMSE is published as
    the table ``errors``.
    """
    products = catalog_load(catalog).checkpoint(eager=True)

    def mining():
        return bk.mine(bk.baskets(lines, products).checkpoint(eager=True), 0.001, 0.0)

    def fitting():
        split = rt.ratings_split(rt.shop_product_ratings(lines, scale)).checkpoint(eager=True)
        return rc.fit_recommender(split)

    # The itemset fit and the recommender fit are independent: run them at once.
    (itemsets, rules), rec = in_parallel(lambda step: step(), [mining, fitting])
    results = {
        "top10products": rp.top_products(lines, products, 10),
        "busiesthourofday": rp.busiest_hours(lines),
        "top3popularcategoryproduct": rp.top_categories(lines, products, 3, 10),
        "mostpopulariteminabasket": itemsets,
        "ifthen": rules,
        "shoprecs": rc.recommend_products(rec, 10),
        "itemrecs": rc.recommend_shops(rec, 10),
    }
    descriptive = ["top10products", "busiesthourofday", "top3popularcategoryproduct",
                   "mostpopulariteminabasket", "ifthen"]
    written = publish_results(spark, out, results, descriptive,
                              {"errors": _error_table(rc.predictions(rec))}, run_id)
    return _summary(spark, written)


def load_sales(lines: DataFrame, csv_files: DataFrame, workbooks: DataFrame, catalog: DataFrame, out: str) -> KeyedStore:
    """Publish landed lines and both kinds of uploads as one table, ``sales``.

    Unreadable CSV records become the table ``csv_quarantine``, and workbooks that cannot be opened
    ``unreadable_workbooks``. All three change in one commit, and a rerun replaces them.
    """
    parsed = cu.parse_receipt_csv(csv_files).checkpoint()
    decoded = wb.decode_workbooks(workbooks)
    sales = unified_sales(lines, cu.receipt_lines_from_csv(parsed), csv_files,
                          wb.receipt_lines_from_workbooks(decoded), workbooks, catalog_load(catalog))
    store = KeyedStore(lines.sparkSession, out)
    store.publish({"sales": (sales, []), "csv_quarantine": (cu.quarantined_records(parsed), ["path", "record"]),
                   "unreadable_workbooks": (wb.unreadable_workbooks(decoded), ["path"])}, checked=True)
    return store


def load_shop_directory(lines: DataFrame, out: str) -> KeyedStore:
    """Publish the shop directory, ``shops``, and the shop of every written label, ``shop_labels``."""
    store = KeyedStore(lines.sparkSession, out)
    run_id = new_run_id()
    written = store.stage({"shop_labels": (shop_labels(lines), ["label"])}, run_id, checked=True)
    shops = shop_directory(store.staged("shop_labels", run_id))
    store.commit(run_id, written | store.stage({"shops": (shops, ["shop"])}, run_id, checked=True))
    return store


def load_shop_segments(lines: DataFrame, out: str, k: int = 4) -> KeyedStore:
    """Publish the segment of every shop, ``shop_segments``, and each segment's product mix, ``segment_mixes``."""
    store = KeyedStore(lines.sparkSession, out)
    run_id = new_run_id()
    ratings = rt.shop_product_ratings(lines, "share").checkpoint()
    segments = segment_shops(ratings, k).checkpoint()
    written = store.stage({"segment_mixes": (segment_mixes(ratings, segments), ["segment", "product_id"])}, run_id, checked=True)
    shops = segment_distances(ratings, segments, store.staged("segment_mixes", run_id))
    store.commit(run_id, written | store.stage({"shop_segments": (shops, ["shop_id"])}, run_id, checked=True))
    return store


def load_demand_forecast(lines: DataFrame, out: str) -> KeyedStore:
    """Publish next month's demand per shop and product, and how well the latest month was forecast.

    ``next_month`` is learned from all months. ``tested`` forecasts the latest known month from those
    before it, and ``errors`` compares that with the plain mean of earlier months.
    """
    store = KeyedStore(lines.sparkSession, out)
    run_id = new_run_id()
    signals = demand_signals(lines)
    coming = forecast_month(signals, signals.last + 1).select(
        "shop_id", "product_id", F.lit(month_name(signals.last + 1)).alias("month"), "forecast")
    written = store.stage({"tested": (forecast_month(signals, signals.last), ["shop_id", "product_id"]),
                           "next_month": (coming, ["shop_id", "product_id"])}, run_id, checked=True)
    errors = forecast_errors(store.staged("tested", run_id)).withColumn("month", F.lit(month_name(signals.last)))
    store.commit(run_id, written | store.stage({"errors": (errors, ["month"])}, run_id, checked=True))
    return store


def publish_product_store(lines: DataFrame, catalog: DataFrame, fmt: str, options: dict[str, str],
                          confirm_replace: bool = False) -> DataFrame:
    """Put the line count of every catalogued product into an external store, and load the store.

    ``fmt`` and ``options`` name the store as for ``spark.write`` and ``spark.read``. Products never
    sold have amount 0. All earlier rows go, which ``confirm_replace`` must allow.
    """
    counts = lines.groupBy("product_id").agg(F.count("*").alias("amount"))
    products = (catalog_load(catalog).join(counts, "product_id", "left")
                .select("product_id", F.coalesce("amount", F.lit(0)).alias("amount"), "description"))
    replace_in_store(products, "products", ["product_id"], fmt, options, confirm_replace)
    return lines.sparkSession.read.format(fmt).options(**options).load()
