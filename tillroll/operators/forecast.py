"""Next month's demand per shop and product, learned from the months before."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import receipt_month, shop_number

SIGNALS = ["mean", "recent", "year_ago", "expected"]


@dataclass
class DemandSignals:
    """What was known of each shop and product before each of the latest months.

    Months are numbered from year 0 on. ``known`` covers the months to learn from, the ``last``
    known month and the one after it.
    """

    known: DataFrame    # shop_id, product_id, month, SIGNALS, actual
    first: int
    last: int
    learn_from: int


def month_name(month: int) -> str:
    return f"{month // 12:04d}-{month % 12 + 1:02d}"


def demand_signals(lines: DataFrame, learn_from: int = 6) -> DemandSignals:
    """Gather the signals for forecasts that learn from ``learn_from`` months.

    Lines without a shop number, a product or a valid month are left out. Per pair sold before a
    month: ``mean`` lines a month, those of the ``recent`` three months, those ``year_ago`` (the
    mean if that is before the first month), the lines ``expected`` if the shop sold the chain's
    mix, and ``actual``, the lines in the month itself.
    """
    written = receipt_month("year_month")
    month = F.substring(written, 1, 4).cast("int") * 12 + F.substring(written, 6, 2).cast("int") - 1
    counts = (lines.select(shop_number("shop").alias("shop_id"), "product_id", month.alias("month")).dropna()
              .groupBy("shop_id", "product_id", "month").agg(F.count("*").alias("lines")).checkpoint())
    first, last = (m or 0 for m in counts.agg(F.min("month"), F.max("month")).first())

    def lines_in(start: int, end: int) -> Column:
        return F.sum(F.when(F.col("month").between(start, end - 1), F.col("lines")).otherwise(0))

    def known(m: int) -> Column:
        age = max(m - first, 1)
        mean = lines_in(first, m) / age
        year_ago = lines_in(m - 12, m - 11).cast("double") if m - 12 >= first else mean
        return F.struct(F.lit(m).alias("month"), F.lit(age).alias("age"), lines_in(first, m).alias("before"), mean.alias("mean"),
                        (lines_in(m - 3, m) / min(age, 3)).alias("recent"), year_ago.alias("year_ago"),
                        lines_in(m, m + 1).alias("actual"))

    months = range(max(first + 1, last - learn_from), last + 2)
    pairs = (counts.groupBy("shop_id", "product_id").agg(F.array(*[known(m) for m in months]).alias("known"))
             .select("shop_id", "product_id", F.inline("known")).where("before > 0").checkpoint())
    # Totals are joined back, not taken over windows: a large shop stays spread over many tasks.
    shops = pairs.groupBy("shop_id", "month").agg(F.sum("before").alias("of_shop"))
    products = pairs.groupBy("product_id", "month").agg(F.sum("before").alias("of_product"))
    chain = shops.groupBy("month").agg(F.sum("of_shop").alias("of_all"))
    expected = F.col("of_shop") * (F.col("of_product") / F.col("of_all")) / F.col("age")
    signals = (pairs.join(shops, ["shop_id", "month"]).join(products, ["product_id", "month"]).join(F.broadcast(chain), "month")
               .select("shop_id", "product_id", "month", *SIGNALS[:-1], expected.alias("expected"), "actual"))
    return DemandSignals(signals.checkpoint(), first, last, learn_from)


def _weights(known: DataFrame) -> np.ndarray:
    """The weights of SIGNALS that come nearest to the actual lines, by least squares."""
    columns = [*SIGNALS, "actual"]
    products = [F.sum(F.col(a) * F.col(b)) for a in SIGNALS for b in columns]
    sums = np.array([v or 0.0 for v in known.agg(*products).first()], float).reshape(len(SIGNALS), len(columns))
    return np.linalg.lstsq(sums[:, :-1], sums[:, -1], rcond=1e-9)[0]


def forecast_month(signals: DemandSignals, month: int) -> DataFrame:
    """The lines expected in ``month``, the last known one or the next, of all pairs sold before it.

    The signals are weighted as would have forecast the months before ``month`` best; nothing sold
    in ``month`` or later plays a part. With a single earlier month the forecast is that month's
    lines. Columns: shop_id, product_id, actual (lines in the month), baseline (mean lines in all
    earlier months), forecast.
    """
    learned = range(max(signals.first + 1, month - signals.learn_from), month)
    weights = _weights(signals.known.where(F.col("month").isin(*learned))) if learned else [1.0, 0.0, 0.0, 0.0]
    forecast = sum(F.lit(float(w)) * F.col(s) for w, s in zip(weights, SIGNALS, strict=True))
    return signals.known.where(F.col("month") == month).select(
        "shop_id", "product_id", "actual", F.col("mean").alias("baseline"), F.greatest(forecast, F.lit(0.0)).alias("forecast"))


def forecast_errors(tested: DataFrame) -> DataFrame:
    """One row on a tested forecast: pairs, and the root-mean-square errors of forecast and baseline."""
    def rmse(guess: str) -> Column:
        return F.sqrt(F.avg((F.col(guess) - F.col("actual")) * (F.col(guess) - F.col("actual"))))

    return tested.agg(F.count("*").alias("pairs"), rmse("forecast").alias("forecast_rmse"), rmse("baseline").alias("baseline_rmse"))
