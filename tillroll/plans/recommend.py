"""Runnable recommender queries over the tables under ``root``.

Each query fits the recommender on the seeded split of the share ratings
(rank 10, 5 iterations, regularisation 0.01) unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import backtest
from tillroll.operators import ratings as rt
from tillroll.operators import recommend as rc
from tillroll.session import in_parallel
from tillroll.sources.tables import read_receipt_lines


def split_ratings(lines: DataFrame, scale: str = "share", seed: int = 42) -> DataFrame:
    """Ratings of one scale tagged train/test by the md5 split, written once."""
    return rt.ratings_split(rt.shop_product_ratings(lines, scale), 0.85, seed).checkpoint(
        eager=True)


def fitted(spark: SparkSession, root: str, scale: str = "share", **params) -> rc.Recommender:
    return rc.fit_recommender(split_ratings(read_receipt_lines(spark, root), scale), **params)


def als_factors(spark: SparkSession, root: str) -> DataFrame:
    """Shop and product factor vectors of the fitted recommender."""
    return rc.factors(fitted(spark, root))


def als_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Scores of the held-out pairs whose shop and product were trained."""
    return rc.predictions(fitted(spark, root))


def als_rmse(spark: SparkSession, root: str) -> DataFrame:
    """Root-mean-square error of the recommender on the held-out pairs."""
    return rc.rmse(rc.predictions(fitted(spark, root)))


def mean_predictor_rmse(spark: SparkSession, root: str) -> DataFrame:
    """Error of predicting the mean training rating, for comparison."""
    split = split_ratings(read_receipt_lines(spark, root))
    return rc.mean_predictor_rmse(rc.rating_folds(split))


def shop_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """The ten best-scored products of every trained shop, as JSON."""
    return rc.recommend_products(fitted(spark, root), 10)


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """The ten best-scored shops of every trained product, as JSON."""
    return rc.recommend_shops(fitted(spark, root), 10)


def recommendation_ids(spark: SparkSession, root: str) -> DataFrame:
    """The recommended product ids of every shop, comma-joined."""
    return rc.recommendation_ids(rc.recommend_products(fitted(spark, root), 10), 0, 10)


def recommendations_excluding_owned(spark: SparkSession, root: str) -> DataFrame:
    """The ten best-scored products each shop has never sold."""
    lines = read_receipt_lines(spark, root)
    rec = rc.fit_recommender(split_ratings(lines))
    owned = rt.shop_id_counts(lines).select("shop_id", "product_id")
    return rc.recommendations_excluding_owned(rec, owned, 10)


def recommendation_list_diversity(spark: SparkSession, root: str) -> DataFrame:
    """Distinct top-10 lists and score size for the share and the mean rating scale."""
    lines = read_receipt_lines(spark, root)

    def measure(scale: str) -> tuple:
        rec = rc.fit_recommender(split_ratings(lines, scale))
        shops, lists = rc.list_diversity(rec, 10)
        return scale, shops, lists, rc.max_abs_score(rec)

    rows = in_parallel(measure, ["share", "mean"])
    return spark.createDataFrame(
        rows, "scale string, shops bigint, distinct_lists bigint, max_abs_score double")


def als_parameter_search(spark: SparkSession, root: str) -> DataFrame:
    """Held-out error of each rank in {5, 10, 20} and regularisation in {0.01, 0.1, 1.0}.

    The nine fits are independent and run from several driver threads at once.
    """
    folds = rc.rating_folds(split_ratings(read_receipt_lines(spark, root), "mean"))
    base = rc.mean_predictor_rmse(folds).first()

    def evaluate(setting: tuple[int, float]) -> tuple:
        rank, reg = setting
        rec = rc.fit_recommender(folds, rank=rank, reg=reg)
        err = rc.rmse(rc.predictions(rec)).first()
        return rank, reg, err["pairs"], err["rmse"], base["rmse"]

    grid = [(rank, reg) for rank in (5, 10, 20) for reg in (0.01, 0.1, 1.0)]
    rows = in_parallel(evaluate, grid, workers=3)
    return spark.createDataFrame(
        rows, "rank int, reg double, pairs bigint, rmse double, baseline_rmse double")


def recommendation_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Products that shops started to sell from July 2026 on, among those recommended before."""
    return backtest.recommendation_backtest(read_receipt_lines(spark, root))
