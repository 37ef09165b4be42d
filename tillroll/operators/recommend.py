"""Shop-by-product recommender: explicit-feedback ALS from MLlib.

Shops are users and products are items. ALS needs 32-bit ids, while product
ids may exceed 32 bits, so training products get a dense index (a written
table) that maps scores back to the original ids. Scores are factor dot
products and are not bit-reproducible across partitionings; the set of pairs
scored and the shape of every result are exact.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.ids import dense_index
from tillroll.session import work_dir

PRODUCT_RECS_SCHEMA = T.ArrayType(T.StructType([
    T.StructField("product_id", T.LongType()), T.StructField("rating", T.FloatType())]))


@dataclass
class RatingFolds:
    """The train and test pairs of a split, and the product index of the training pairs."""

    index: DataFrame    # product_id -> item (dense int), training products only
    train: DataFrame    # shop_id, product_id, item, rating
    test: DataFrame     # shop_id, product_id, rating


@dataclass
class Recommender(RatingFolds):
    """A fitted model with the pairs and the index it was fitted on."""

    model: ALSModel


def rating_folds(split: DataFrame) -> RatingFolds:
    """Index the training products of a ratings_split table and write its training pairs once."""
    train = split.where(F.col("fold") == "train").select("shop_id", "product_id", "rating")
    test = split.where(F.col("fold") == "test").select("shop_id", "product_id", "rating")
    index = dense_index(train, "product_id", "item")
    return RatingFolds(index, train.join(index, "product_id").checkpoint(eager=True), test)


def fit_recommender(split: DataFrame | RatingFolds, rank: int = 10, max_iter: int = 5,
                    reg: float = 0.01, seed: int = 42, blocks: int | None = None) -> Recommender:
    """Fit ALS on the 'train' fold of a ratings_split table, or on folds made before.

    ``blocks`` sets the user and item block counts; by default it follows the
    session's parallelism (at least MLlib's 10), so each alternating step runs
    as many tasks as the cluster has cores.
    """
    folds = split if isinstance(split, RatingFolds) else rating_folds(split)
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg, userCol="shop_id", itemCol="item",
              ratingCol="rating", implicitPrefs=False, nonnegative=False, seed=seed,
              coldStartStrategy="drop")
    spark = folds.train.sparkSession
    blocks = blocks or max(10, spark.sparkContext.defaultParallelism)
    als = als.setNumUserBlocks(blocks).setNumItemBlocks(blocks)
    if folds.train.isEmpty():
        # MLlib fits no model without ratings: one without factors recommends nothing.
        model = als.fit(spark.createDataFrame([(0, 0, 1.0)], "shop_id int, item int, rating double"))
        model = _with_factors(spark, model, model.userFactors.limit(0), model.itemFactors.limit(0))
    else:
        model = als.fit(folds.train)
    return Recommender(folds.index, folds.train, folds.test, model)


def _with_factors(spark: SparkSession, model: ALSModel, shops: DataFrame, items: DataFrame) -> ALSModel:
    """The same model with other factors (saved and loaded with MLlib)."""
    base = work_dir(spark, "recommender")
    model.write().save(f"{base}/model")
    spark.read.text(f"{base}/model/metadata").write.text(f"{base}/changed/metadata")
    shops.write.parquet(f"{base}/changed/userFactors")
    items.write.parquet(f"{base}/changed/itemFactors")
    return ALSModel.load(f"{base}/changed")


def factors(rec: Recommender) -> DataFrame:
    """Shop and product factor vectors: kind ('shop' or 'product'), id, features."""
    shops = rec.model.userFactors.select(F.lit("shop").alias("kind"),
                                         F.col("id").cast("bigint").alias("id"), "features")
    products = (rec.model.itemFactors.withColumnRenamed("id", "item")
                .join(rec.index, "item")
                .select(F.lit("product").alias("kind"), F.col("product_id").alias("id"),
                        "features"))
    return shops.unionByName(products)


def scored_test_pairs(rec: RatingFolds) -> DataFrame:
    """Test pairs whose shop and product both occur in training (exact, no scores)."""
    shops = rec.train.select("shop_id").distinct()
    return (rec.test.join(rec.index, "product_id")
            .join(shops, "shop_id", "left_semi"))


def predictions(rec: Recommender) -> DataFrame:
    """Scores of the kept test pairs: shop_id, product_id, rating, prediction (float)."""
    scored = rec.model.transform(scored_test_pairs(rec))
    return scored.select("shop_id", "product_id", "rating",
                         F.col("prediction").cast("float").alias("prediction"))


def rmse(scored: DataFrame, prediction: str = "prediction") -> DataFrame:
    """Root-mean-square error and the number of scored pairs; null rmse for none."""
    err = F.col("rating") - F.col(prediction)
    return scored.agg(F.sqrt(F.avg(err * err)).alias("rmse"),
                      F.count(F.lit(1)).alias("pairs"))


def mean_predictor_rmse(rec: RatingFolds) -> DataFrame:
    """Error of predicting the mean training rating on the same kept test pairs."""
    mean = rec.train.agg(F.avg("rating")).first()[0]
    mean_col = F.lit(mean).cast("double")
    err = F.col("rating") - mean_col
    return scored_test_pairs(rec).agg(mean_col.alias("mean_rating"),
                                      F.count(F.lit(1)).alias("pairs"),
                                      F.sqrt(F.avg(err * err)).alias("rmse"))


def _products_by_shop(rec: Recommender, ranked: DataFrame) -> DataFrame:
    """Map item indices of (shop_id, pos, item, rating) back to product ids, in order."""
    named = ranked.join(rec.index, "item")
    return (named.groupBy("shop_id")
            .agg(F.sort_array(F.collect_list(F.struct("pos", "product_id", "rating")))
                 .alias("recs"))
            .select("shop_id", F.transform("recs", lambda r: F.struct(
                r["product_id"].alias("product_id"), r["rating"].alias("rating")))
                .alias("products")))


def recommend_products(rec: Recommender, k: int = 10) -> DataFrame:
    """Per training shop, the k best-scored training products as JSON, best first.

    Products the shop already sells are not excluded.
    """
    top = rec.model.recommendForAllUsers(k)
    ranked = top.select("shop_id", F.posexplode("recommendations").alias("pos", "r")).select(
        "shop_id", "pos", F.col("r.item").alias("item"), F.col("r.rating").alias("rating"))
    lists = _products_by_shop(rec, ranked)
    return lists.select("shop_id", F.to_json("products").alias("products"))


def recommend_shops(rec: Recommender, k: int = 10) -> DataFrame:
    """Per training product, the k best-scored training shops as JSON, best first."""
    top = rec.model.recommendForAllItems(k)
    named = top.join(rec.index, "item")
    return named.select("product_id", F.to_json("recommendations").alias("shops"))


def recommendation_ids(recs: DataFrame, start: int = 0, stop: int = 10,
                       key: str = "shop_id", list_col: str = "products",
                       id_field: str = "product_id") -> DataFrame:
    """Ids-only form of a JSON recommendation list: positions start..stop-1, comma-joined."""
    schema = T.ArrayType(T.StructType([T.StructField(id_field, T.LongType()),
                                       T.StructField("rating", T.FloatType())]))
    parsed = F.from_json(F.col(list_col), schema)
    length = max(0, stop - start)
    ids = F.transform(F.slice(parsed, start + 1, length), lambda r: r[id_field].cast("string"))
    return recs.select(key, F.concat_ws(",", ids).alias("ids"))


def recommendations_excluding_owned(rec: Recommender, owned: DataFrame, k: int = 10,
                                    block_shops: int = 1024, block_items: int = 2048) -> DataFrame:
    """Per training shop, its k best-scored training products it has never sold.

    ``owned`` holds (shop_id, product_id) pairs with any line. Equal scores go to the smaller
    product id.
    """
    sold = owned.select("shop_id", "product_id").join(rec.index, "product_id").select("shop_id", "item")
    best = best_unsold(rec.model.userFactors, rec.model.itemFactors, sold, k, block_shops, block_items)
    return best.join(rec.index, "item").select("shop_id", "rank", "product_id", F.col("score").cast("float").alias("score"))


def best_unsold(shops: DataFrame, items: DataFrame, sold: DataFrame, k: int = 10,
                block_shops: int = 1024, block_items: int = 2048) -> DataFrame:
    """Per shop, the k items with the highest factor product among those it has not sold.

    ``shops`` and ``items`` have id and features; ``sold`` has (shop_id, item) pairs. Shops and
    items are scored in blocks, each in a task of its own. A block leaves out the pairs sold in
    it and passes on k items per shop, so no row or task grows with what a shop sells. Columns:
    shop_id, rank, item, score; equal scores go to the smaller item.
    """
    rows = shops.count() // block_shops + 1
    columns = items.count() // block_items + 1

    def row(shop: str) -> Column:
        return F.pmod(F.xxhash64(shop), F.lit(rows)).cast("int").alias("row")

    def column(item: str) -> Column:
        return F.floor(F.col(item) / block_items).cast("int").alias("column")

    # Every block of shops meets every block of products once.
    factors = (shops.select(F.lit(True).alias("is_shop"), "id", "features", row("id"),
                            F.explode(F.sequence(F.lit(0), F.lit(columns - 1))).alias("column"))
               .unionByName(items.select(
                   F.lit(False).alias("is_shop"), "id", "features", column("id"),
                   F.explode(F.sequence(F.lit(0), F.lit(rows - 1))).alias("row"))))
    sold = sold.select("shop_id", "item", row("shop_id"), column("item")).distinct()

    def best_of_block(both: pd.DataFrame, sold: pd.DataFrame) -> pd.DataFrame:
        shops = both[both["is_shop"]]
        items = both[~both["is_shop"]].sort_values("id")
        if shops.empty or items.empty:
            return pd.DataFrame({"shop_id": [], "item": [], "score": []})
        scores = np.stack(shops["features"]) @ np.stack(items["features"]).T
        at_shop = pd.Index(shops["id"]).get_indexer(sold["shop_id"])
        at_item = pd.Index(items["id"]).get_indexer(sold["item"])
        trained = at_shop >= 0
        scores[at_shop[trained], at_item[trained]] = -np.inf
        best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        found = pd.DataFrame({"shop_id": np.repeat(shops["id"].to_numpy(), best.shape[1]),
                              "item": items["id"].to_numpy()[best.ravel()],
                              "score": np.take_along_axis(scores, best, axis=1).ravel()})
        return found[found["score"] > -np.inf]

    scored = (factors.groupBy("row", "column").cogroup(sold.groupBy("row", "column"))
              .applyInPandas(best_of_block, "shop_id int, item int, score double"))
    order = Window.partitionBy("shop_id").orderBy(F.desc("score"), F.asc("item"))
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("shop_id", "rank", "item", "score"))


def _negated_model(rec: Recommender) -> ALSModel:
    """The same model with every product factor negated."""
    items = rec.model.itemFactors.select("id", F.transform("features", lambda x: -x).alias("features"))
    return _with_factors(rec.train.sparkSession, rec.model, rec.model.userFactors, items)


def max_abs_score(rec: Recommender) -> float | None:
    """Largest |shop . product| over all training shops and products.

    The best and the worst product per shop come from two top-1 searches, one
    on the model with negated product factors; no pair table is formed.
    """
    top = rec.model.recommendForAllUsers(1).select(
        F.col("recommendations")[0]["rating"].alias("s"))
    low = _negated_model(rec).recommendForAllUsers(1).select(
        F.col("recommendations")[0]["rating"].alias("s"))
    row = top.unionByName(low).agg(F.max(F.abs("s")).alias("m")).first()
    return None if row is None or row["m"] is None else float(row["m"])


def list_diversity(rec: Recommender, k: int = 10) -> tuple[int, int]:
    """(training shops, distinct ordered top-k product-id lists among them)."""
    ids = recommendation_ids(recommend_products(rec, k), 0, k)
    row = ids.agg(F.count(F.lit(1)).alias("shops"),
                  F.count_distinct("ids").alias("lists")).first()
    return int(row["shops"]), int(row["lists"])


# SQL (DuckDB) stating the expected result, over the table receipt_lines: the mean predictor on the
# held-out pairs of the seeded md5 split of share ratings.
MEAN_PREDICTOR_RMSE_SQL = """
WITH counts AS (
  SELECT * FROM (
    SELECT TRY_CAST(NULLIF(regexp_extract(shop, '[0-9]+'), '') AS INTEGER) AS shop_id,
           product_id, count(*) AS n
    FROM receipt_lines WHERE product_id IS NOT NULL GROUP BY 1, 2)
  WHERE shop_id IS NOT NULL),
totals AS (SELECT shop_id, sum(n) AS total FROM counts GROUP BY 1),
rated AS (
  SELECT shop_id, product_id, CAST(n AS DOUBLE) / total AS rating,
         CASE WHEN (('0x' || substr(md5(CAST(shop_id AS VARCHAR) || '|'
                    || CAST(product_id AS VARCHAR) || '|42'), 1, 8))::BIGINT % 100) < 85
              THEN 'train' ELSE 'test' END AS fold
  FROM counts JOIN totals USING (shop_id)),
train AS (SELECT * FROM rated WHERE fold = 'train'),
scored AS (
  SELECT * FROM rated t WHERE fold = 'test'
    AND shop_id IN (SELECT shop_id FROM train) AND product_id IN (SELECT product_id FROM train))
SELECT (SELECT avg(rating) FROM train) AS mean_rating, count(*) AS pairs,
       sqrt(avg(power(rating - (SELECT avg(rating) FROM train), 2))) AS rmse
FROM scored
"""
