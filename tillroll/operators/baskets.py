"""Market-basket analysis: baskets, frequent itemsets, association rules.

A basket is the set of distinct leaf labels on one receipt number. Frequent
itemsets grow by one label at a time, each size counted over all baskets; they
are written once (checkpoint) and the rules are derived from that written table
with joins, so itemsets and rules always describe the same baskets and the
mining never runs twice.
"""

from __future__ import annotations

import math
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import shop_number
from tillroll.functions.ids import with_ordered_id

# Up to so many frequent sets of one size are sent to every task; more are joined by a shuffle.
BROADCAST_SETS = 1_000_000


def baskets(lines: DataFrame, products: DataFrame, key: str | list[str] = "receipt_no",
            item: str = "description") -> DataFrame:
    """One row per basket key: the sorted distinct non-null ``item`` values.

    Lines join their product's catalog row (uncatalogued lines drop); a basket
    whose labels are all null has an empty array. Strings sort by code point.
    """
    keys = [key] if isinstance(key, str) else list(key)
    joined = (lines.select(*keys, "product_id").where(F.col("product_id").isNotNull())
              .join(products.select("product_id", F.col(item).alias("__item")), "product_id"))
    return joined.groupBy(*keys).agg(F.sort_array(F.collect_set("__item")).alias("items"))


def min_count(min_support: float, n: int) -> int:
    """ceil(min_support * n), computed exactly on the decimal value of min_support."""
    return int(math.ceil(Decimal(repr(float(min_support))) * n))


def _grow_itemsets(held: DataFrame, group: list[str], needs: Column | DataFrame) -> DataFrame:
    """Every label set in enough baskets of its group: the group columns, items, freq.

    ``held`` has the group columns and ``items``, sorted and distinct. ``needs`` is the least
    count of baskets, or a table of it (``need``) by group. Only frequent labels stay in the
    baskets, as numbers, and equal baskets then become one row with a weight. A set grows by
    two labels that follow it in its baskets, where it is frequent with each of them.
    """
    labels = held.withColumn("basket", F.monotonically_increasing_id()).select(*group, "basket", F.explode("items").alias("label"))
    counts = labels.groupBy(*group, "label").agg(F.count("*").alias("freq"))
    counts = counts.join(needs, group) if isinstance(needs, DataFrame) else counts.withColumn("need", needs)
    # A label's number belongs to one group only and follows the order of labels.
    singles = with_ordered_id(counts.where("freq >= need"), [F.col(c) for c in [*group, "label"]], "code").checkpoint()
    numbers = singles.select(*group, "label", "code", "need")
    # Without groups, the least support bounds the number of frequent labels.
    numbers = numbers.repartition(*group, "label") if group else F.broadcast(numbers)
    # ``rest`` holds the labels of a basket that follow a set and are frequent with it. The first set is empty.
    open_sets = (labels.join(numbers, [*group, "label"])
                 .groupBy("basket", "need").agg(F.sort_array(F.collect_list("code")).alias("rest"))
                 .where(F.size("rest") > 1).groupBy("need", "rest").agg(F.count("*").alias("weight"))
                 .withColumn("set", F.lit(0).cast("bigint")).checkpoint())
    sets = held.sparkSession.range(1).select(F.col("id").alias("set"), F.expr("array()").cast("array<bigint>").alias("codes"))
    sizes = []
    while True:
        grown = (open_sets.select("set", "need", "weight", "rest", F.posexplode("rest").alias("i", "code"))
                 .where(F.col("i") < F.size("rest") - 1)
                 .select("set", "need", "weight", "code", F.slice("rest", F.col("i") + 2, F.size("rest")).alias("rest")))
        frequent = (grown.select("set", "code", "need", "weight", F.explode("rest").alias("next"))
                    .groupBy("set", "code", "next", "need").agg(F.sum("weight").alias("freq")).where("freq >= need"))
        # One row per set grown by one label, with the labels that may follow.
        longer = (frequent.groupBy("set", "code").agg(F.sort_array(F.collect_list(F.struct("next", "freq"))).alias("found"))
                  .join(sets, "set").select("set", "code", F.array_append("codes", F.col("code")).alias("codes"), "found",
                                            F.monotonically_increasing_id().alias("longer")).checkpoint())
        found = longer.agg(F.sum(F.size("found"))).first()[0]
        if not found:
            break
        sizes.append(longer.select("codes", F.inline("found")).select(
            F.array_append("codes", F.col("next")).alias("codes"), "freq"))
        follow = longer.where(F.size("found") > 1).select("set", "code", "longer", F.col("found.next").alias("next"))
        open_sets = (grown.where(F.size("rest") > 1)
                     .join(F.broadcast(follow) if found <= BROADCAST_SETS else follow, ["set", "code"])
                     .select(F.col("longer").alias("set"), "need", "weight", F.array_intersect("next", "rest").alias("rest"))
                     .where(F.size("rest") > 1).checkpoint())
        sets = longer.select(F.col("longer").alias("set"), "codes")
    found = singles.select(*group, F.array("label").alias("items"), F.col("freq").cast("bigint"))
    if not sizes:
        return found
    named = (reduce(DataFrame.unionByName, sizes).select("codes", "freq", F.explode("codes").alias("code"))
             .join(singles.select(*group, "label", "code"), "code")
             .groupBy(*group, "codes", "freq").agg(F.sort_array(F.collect_list("label")).alias("items")))
    return found.unionByName(named.select(*group, "items", "freq"))


def mine_itemsets(baskets_df: DataFrame, min_support: float = 0.001,
                  items_col: str = "items", n: int | None = None) -> tuple[DataFrame, int]:
    """Mine frequent itemsets and return (itemsets with items and freq, N).

    ``n`` is the basket count (counted when not given). Items inside each set
    are sorted by code point. The result is checkpointed.
    """
    if n is None:
        n = baskets_df.count()
    need = F.lit(max(1, min_count(min_support, n)))
    itemsets = _grow_itemsets(baskets_df.select(F.col(items_col).alias("items")), [], need)
    return itemsets.checkpoint(eager=True), n


def rank_itemsets(itemsets: DataFrame) -> DataFrame:
    """Dense ids from 0 by freq descending, then items element by element."""
    ranked = with_ordered_id(itemsets, [F.desc("freq"), F.asc("items")], "id")
    return ranked.select("id", "items", "freq")


def frequent_itemsets(baskets_df: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Every label set in at least ceil(min_support N) baskets, with freq and id."""
    itemsets, _ = mine_itemsets(baskets_df, min_support)
    return rank_itemsets(itemsets)


def rules_from_itemsets(itemsets: DataFrame, n: int, min_confidence: float = 0.0) -> DataFrame:
    """Rules S minus {y} -> [y] for every frequent set S of two or more labels.

    confidence = freq(S) / freq(antecedent); lift = confidence / (freq([y]) / N).
    Derived with joins from a written itemset table; every subset of a frequent
    set is frequent, so each antecedent finds its count.
    """
    sets = itemsets.where(F.size("items") >= 2).select(
        F.col("items").alias("whole"), F.col("freq").alias("whole_freq"),
        F.explode("items").alias("y"))
    candidates = sets.select(
        F.filter("whole", lambda x: x != F.col("y")).alias("antecedent"),
        "y", "whole_freq")
    antecedents = itemsets.select(F.col("items").alias("antecedent"),
                                  F.col("freq").alias("antecedent_freq"))
    singles = itemsets.where(F.size("items") == 1).select(
        F.col("items")[0].alias("y"), F.col("freq").alias("y_freq"))
    confidence = F.col("whole_freq") / F.col("antecedent_freq")
    rules = (candidates.join(antecedents, "antecedent").join(singles, "y")
             .select("antecedent", F.array("y").alias("consequent"),
                     confidence.cast("double").alias("confidence"),
                     (confidence / (F.col("y_freq") / F.lit(float(n)))).cast("double")
                     .alias("lift")))
    return rules.where(F.col("confidence") >= F.lit(min_confidence))


def rank_rules(rules: DataFrame) -> DataFrame:
    """Dense ids from 0 by confidence descending, then antecedent, then consequent."""
    ranked = with_ordered_id(rules, [F.desc("confidence"), F.asc("antecedent"),
                                     F.asc("consequent")], "id")
    return ranked.select("id", "antecedent", "consequent", "confidence", "lift")


def mine(baskets_df: DataFrame, min_support: float = 0.001,
         min_confidence: float = 0.0) -> tuple[DataFrame, DataFrame]:
    """Ranked itemsets and ranked rules, mined once."""
    itemsets, n = mine_itemsets(baskets_df, min_support)
    ranked = rank_itemsets(itemsets)
    rules = rules_from_itemsets(itemsets, n, min_confidence).checkpoint(eager=True)
    return ranked, rank_rules(rules)


def association_rules(baskets_df: DataFrame, min_support: float = 0.001,
                      min_confidence: float = 0.0, ranked: bool = True) -> DataFrame:
    """Every rule from the frequent itemsets, with confidence, lift and (ranked) id."""
    itemsets, n = mine_itemsets(baskets_df, min_support)
    rules = rules_from_itemsets(itemsets, n, min_confidence)
    return rank_rules(rules.checkpoint(eager=True)) if ranked else rules


def shop_frequent_itemsets(lines: DataFrame, products: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Frequent label sets mined separately within each exact shop label.

    Each shop has its own threshold ceil(min_support N_shop), and all shops are mined at once.
    """
    # Written once: the sizes and the mining read them.
    shop_baskets = baskets(lines.where(F.col("shop").isNotNull()), products,
                           ["shop", "receipt_no"]).checkpoint()
    need = F.ceil(F.count("*") * F.lit(Decimal(repr(float(min_support))))).cast("bigint")
    needs = shop_baskets.groupBy("shop").agg(F.greatest(need, F.lit(1)).alias("need"))
    return _grow_itemsets(shop_baskets.select("shop", "items"), ["shop"], needs)


def basket_rule_matches(baskets_df: DataFrame, rules: DataFrame,
                        min_confidence: float = 0.3, measure: str = "confidence",
                        min_lift: float | None = None) -> DataFrame:
    """For each basket, labels it lacks that a rule predicts from labels it holds.

    A rule is anchored on its antecedent label that is rarest in the baskets,
    so a basket meets only the rules anchored on one of its own labels; the
    rest of the antecedent and the consequent are then checked on the basket.
    Rules need confidence >= ``min_confidence`` and, when given, lift >
    ``min_lift``. Columns: receipt_no, item, the best ``measure`` among the
    matching rules ('confidence' or 'lift'), rules.
    """
    if measure not in ("confidence", "lift"):
        raise ValueError("measure must be 'confidence' or 'lift'")
    strong = rules.where(F.col("confidence") >= F.lit(min_confidence))
    if min_lift is not None:
        strong = strong.where(F.col("lift") > F.lit(min_lift))
    label_freq = (baskets_df.select(F.explode("items").alias("label"))
                  .groupBy("label").agg(F.count(F.lit(1)).alias("f")))
    exploded = strong.select("antecedent", "consequent", measure,
                             F.explode("antecedent").alias("label"))
    anchored = (exploded.join(label_freq, "label")
                .groupBy("antecedent", "consequent", measure)
                .agg(F.min(F.struct("f", "label")).alias("anchor"))
                .select("antecedent", F.col("consequent")[0].alias("item"), measure,
                        F.col("anchor.label").alias("label")))
    held = baskets_df.select("receipt_no", "items", F.explode("items").alias("label"))
    contains_all: Column = F.forall("antecedent", lambda x: F.array_contains(F.col("items"), x))
    matched = (held.join(anchored, "label")
               .where(contains_all & ~F.array_contains(F.col("items"), F.col("item"))))
    return matched.groupBy("receipt_no", "item").agg(
        F.max(measure).alias(measure), F.count(F.lit(1)).alias("rules"))


def count_itemsets(baskets_df: DataFrame, itemsets: DataFrame) -> DataFrame:
    """How many baskets hold each of some distinct label sets, mined there or not: items, freq.

    A set is looked up by its label that is rarest in the baskets, so a basket meets only sets
    that hold one of its own labels. Sets found nowhere have freq 0.
    """
    held = baskets_df.select("items", F.explode("items").alias("label"))
    often = held.groupBy("label").agg(F.count("*").alias("f"))
    wanted = (itemsets.select(F.col("items").alias("wanted"), F.explode("items").alias("label"))
              .join(often, "label", "left").groupBy("wanted")
              .agg(F.min(F.struct(F.coalesce("f", F.lit(0)), "label")).getField("label").alias("label")))
    found = (held.join(wanted, "label").where(F.forall("wanted", lambda x: F.array_contains("items", x)))
             .groupBy("wanted").agg(F.count("*").alias("freq")))
    return itemsets.join(found.withColumnRenamed("wanted", "items"), "items", "left").na.fill(0, ["freq"])


def basket_size_distribution(lines: DataFrame) -> DataFrame:
    """Receipts and lines per receipt size (lines per exact receipt_no, null one receipt)."""
    sizes = lines.groupBy("receipt_no").agg(F.count(F.lit(1)).alias("size"))
    return sizes.groupBy("size").agg(F.count(F.lit(1)).alias("receipts"),
                                     (F.col("size") * F.count(F.lit(1))).alias("lines"))


def pair_counts(members: DataFrame, key: str, item: str, min_count: int = 2,
                block: int = 256, group: list[str] | None = None) -> DataFrame:
    """Unordered pairs of distinct items sharing at least ``min_count`` keys.

    ``members`` holds (key, item) rows; repeats count once. With ``group``
    columns, pairs are counted separately within each group. Items in fewer
    than ``min_count`` keys cannot be part of such a pair and are pruned
    first. A key with many items is cut into chunks of about ``block`` items
    and its pairs are formed per pair of chunks, so no single task has to form
    all pairs of one very large key. Columns: the group columns, item_a (the
    smaller), item_b, count.
    """
    g = list(group or [])
    present = F.col(key).isNotNull() & F.col(item).isNotNull()
    for c in g:
        present = present & F.col(c).isNotNull()
    km = (members.where(present)
          .select(*g, F.col(key).alias("k"), F.col(item).alias("i")).distinct())
    if min_count > 1:
        kept = (km.groupBy(*g, "i").agg(F.count(F.lit(1)).alias("r"))
                .where(F.col("r") >= min_count).select(*g, "i"))
        km = km.join(kept, [*g, "i"], "left_semi")
    # The key's size only decides how finely it is cut. It is counted per task
    # first and joined back, so a large key's items never have to meet.
    sizes = km.groupBy(*g, "k").agg(F.count(F.lit(1)).alias("m")).where(F.col("m") >= 2)
    chunks = F.greatest(F.lit(1), F.ceil(F.col("m") / F.lit(block))).cast("int")
    km = (km.join(sizes, [*g, "k"])
          .withColumn("chunks", chunks)
          .withColumn("chunk", F.pmod(F.xxhash64("i"), F.col("chunks")).cast("int")))
    other = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    placed = km.select(*g, "k", "i", "chunk", other.alias("other"))
    placed = placed.select(*g, "k", "i", "chunk", F.least("chunk", "other").alias("lo"),
                           F.greatest("chunk", "other").alias("hi"))
    a = placed.select(*g, "k", "lo", "hi", F.col("i").alias("item_a"),
                      F.col("chunk").alias("ca"))
    b = placed.select(*g, "k", "lo", "hi", F.col("i").alias("item_b"),
                      F.col("chunk").alias("cb"))
    in_block = (((F.col("ca") == F.col("lo")) & (F.col("cb") == F.col("hi")))
                | ((F.col("ca") == F.col("hi")) & (F.col("cb") == F.col("lo"))))
    pairs = (a.join(b, [*g, "k", "lo", "hi"])
             .where((F.col("item_a") < F.col("item_b")) & in_block))
    return (pairs.groupBy(*g, "item_a", "item_b").agg(F.count(F.lit(1)).alias("count"))
            .where(F.col("count") >= min_count))


def product_pair_counts(lines: DataFrame, min_receipts: int = 2,
                        block: int = 256) -> DataFrame:
    """Unordered product pairs on at least ``min_receipts`` receipts (exact receipt_no).

    Columns: product_a (the smaller id), product_b, receipts.
    """
    pairs = pair_counts(lines, "receipt_no", "product_id", min_receipts, block)
    return pairs.select(F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"),
                        F.col("count").alias("receipts"))


def category_affinity(lines: DataFrame, products: DataFrame, min_baskets: int = 2,
                      block: int = 256, per_shop: bool = False) -> DataFrame:
    """Pairs of top-level categories bought together, with support and lift.

    A basket is one non-null receipt_no with at least one catalogued line; N
    counts them. For categories a < b: baskets holding both, support = baskets / N,
    lift = support / (share of baskets with a * share with b). Lift above 1
    means the two are bought together more often than by chance. With
    ``per_shop``, everything is computed within each shop number (shop_id),
    a basket then being a receipt_no within that shop number.
    """
    g = ["shop_id"] if per_shop else []
    labelled = (lines.select(shop_number("shop").alias("shop_id"), "receipt_no", "product_id")
                .where(F.col("product_id").isNotNull() & F.col("receipt_no").isNotNull())
                .join(products.select("product_id", "category"), "product_id"))
    if per_shop:
        labelled = labelled.where(F.col("shop_id").isNotNull())
    # Written once, so that the three counts below don't scan and join the lines again.
    labelled = labelled.select(*g, "receipt_no", "category").distinct().checkpoint(eager=True)
    n = labelled.select(*g, "receipt_no").distinct().groupBy(*g).agg(
        F.count(F.lit(1)).alias("n"))
    singles = (labelled.where(F.col("category").isNotNull())
               .groupBy(*g, "category").agg(F.count(F.lit(1)).alias("f")))
    pairs = pair_counts(labelled, "receipt_no", "category", min_baskets, block, g)
    fa = singles.select(*g, F.col("category").alias("item_a"), F.col("f").alias("fa"))
    fb = singles.select(*g, F.col("category").alias("item_b"), F.col("f").alias("fb"))
    total = F.col("n").cast("double")
    support = F.col("count") / total
    lift = support / ((F.col("fa") / total) * (F.col("fb") / total))
    joined = pairs.join(fa, [*g, "item_a"]).join(fb, [*g, "item_b"])
    if g:
        joined = joined.join(n, g)
    else:
        # One basket count for all pairs: a single number reaches the driver.
        row = n.first()
        joined = joined.withColumn("n", F.lit(row["n"] if row else 0))
    return joined.select(*g, F.col("item_a").alias("category_a"),
                         F.col("item_b").alias("category_b"), F.col("count").alias("baskets"),
                         support.cast("double").alias("support"),
                         lift.cast("double").alias("lift"))


def sampled_frequent_itemsets(baskets_df: DataFrame, fraction: float = 0.1,
                              min_support: float = 0.001, seed: int = 42) -> DataFrame:
    """Frequent itemsets of a seeded sample of baskets, counts scaled to the whole.

    Baskets are sampled by a hash of their key and the seed, so the sample does
    not depend on partitioning. ``freq`` estimates the full count as
    sample_freq / fraction; ``sample_freq`` is the exact count in the sample.
    """
    per_mille = int(round(fraction * 1_000_000))
    bucket = F.pmod(F.xxhash64(F.col("receipt_no"), F.lit(seed)), F.lit(1_000_000))
    sample = baskets_df.where(bucket < per_mille)
    itemsets, _ = mine_itemsets(sample, min_support)
    estimated = itemsets.select(
        "items", F.round(F.col("freq") / F.lit(fraction)).cast("bigint").alias("freq"),
        F.col("freq").alias("sample_freq"))
    ranked = with_ordered_id(estimated, [F.desc("sample_freq"), F.asc("items")], "id")
    return ranked.select("id", "items", "freq", "sample_freq")


# SQL (DuckDB) stating the expected result, over the tables receipt_lines and product_catalog.
# Frequent itemsets grow by one label at a time, for as long as any are found.
def _products_cte() -> str:
    from tillroll.operators.catalog import CATALOG_LOAD_SQL
    return f"products AS ({CATALOG_LOAD_SQL})"


def _baskets_cte(item: str, keys: str = "receipt_no") -> str:
    return f"""baskets AS (
  SELECT {keys}, coalesce(list_sort(list_distinct(list(p.{item}) FILTER (WHERE p.{item} IS NOT NULL))),
                          []::VARCHAR[]) AS items
  FROM receipt_lines l JOIN products p USING (product_id) GROUP BY {keys})"""


def _itemsets_sql(item: str, support: str, by_shop: bool = False) -> str:
    keys = "l.shop, receipt_no" if by_shop else "receipt_no"
    where = "WHERE l.shop IS NOT NULL" if by_shop else ""
    shop = "shop" if by_shop else "0"
    held = _baskets_cte(item, keys).replace("GROUP BY", f"{where} GROUP BY")
    return f"""WITH RECURSIVE {_products_cte()}, {held},
b AS (SELECT row_number() OVER () AS rid, {shop} AS shop, items FROM baskets),
need AS (SELECT shop, CAST(ceil(count(*) * {support}) AS BIGINT) AS m FROM b GROUP BY shop),
bi AS (SELECT rid, shop, m, unnest(items) AS item FROM b JOIN need USING (shop)),
held_sets AS (
  SELECT rid, shop, m, [item] AS items, item AS last FROM bi
  QUALIFY count(*) OVER (PARTITION BY shop, item) >= m
  UNION ALL
  SELECT * FROM (
    SELECT h.rid, h.shop, h.m, list_append(h.items, bi.item) AS items, bi.item AS last
    FROM held_sets h JOIN bi ON h.rid = bi.rid AND bi.item > h.last)
  QUALIFY count(*) OVER (PARTITION BY shop, items) >= m),
itemsets AS (SELECT shop, items, count(*) AS freq FROM held_sets GROUP BY shop, items)"""


BASKETS_SQL = f"""
WITH {_products_cte()}, {_baskets_cte('description')}
SELECT receipt_no, items FROM baskets
"""

FREQUENT_ITEMSETS_SQL = _itemsets_sql("description", "0.001") + """
SELECT row_number() OVER (ORDER BY freq DESC, items) - 1 AS id, items, freq FROM itemsets
"""

CATEGORY_ITEMSETS_SQL = _itemsets_sql("category", "0.01") + """
SELECT row_number() OVER (ORDER BY freq DESC, items) - 1 AS id, items, freq FROM itemsets
"""

SHOP_FREQUENT_ITEMSETS_SQL = _itemsets_sql("description", "0.01", by_shop=True) + """
SELECT shop, items, freq FROM itemsets
"""

_RULES_TAIL = """,
n AS (SELECT count(*) AS n FROM b),
cand AS (SELECT s.items AS whole, s.freq AS whole_freq, unnest(s.items) AS y
         FROM itemsets s WHERE len(s.items) >= 2),
rules AS (
  SELECT list_filter(c.whole, lambda x: x <> c.y) AS antecedent, [c.y] AS consequent,
         CAST(c.whole_freq AS DOUBLE) / a.freq AS confidence,
         (CAST(c.whole_freq AS DOUBLE) / a.freq) / (CAST(s1.freq AS DOUBLE) / (SELECT n FROM n)) AS lift
  FROM cand c JOIN itemsets a ON a.items = list_filter(c.whole, lambda x: x <> c.y)
  JOIN itemsets s1 ON s1.items = [c.y])
"""

ASSOCIATION_RULES_SQL = _itemsets_sql("description", "0.001") + _RULES_TAIL + """
SELECT row_number() OVER (ORDER BY confidence DESC, antecedent, consequent) - 1 AS id,
       antecedent, consequent, confidence, lift FROM rules
"""

BASKET_RULE_MATCHES_SQL = _itemsets_sql("description", "0.001") + _RULES_TAIL + """,
held AS (SELECT receipt_no, items FROM baskets)
SELECT h.receipt_no, r.consequent[1] AS item, max(r.confidence) AS confidence, count(*) AS rules
FROM held h JOIN rules r
  ON r.confidence >= 0.3 AND list_has_all(h.items, r.antecedent)
     AND NOT list_contains(h.items, r.consequent[1])
GROUP BY 1, 2
"""

BASKET_SIZE_DISTRIBUTION_SQL = """
SELECT size, count(*) AS receipts, size * count(*) AS lines
FROM (SELECT receipt_no, count(*) AS size FROM receipt_lines GROUP BY receipt_no)
GROUP BY size
"""

PRODUCT_PAIR_COUNTS_SQL = """
WITH rp AS (SELECT DISTINCT receipt_no, product_id FROM receipt_lines
            WHERE receipt_no IS NOT NULL AND product_id IS NOT NULL)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS receipts
FROM rp a JOIN rp b ON a.receipt_no = b.receipt_no AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING count(*) >= 2
"""

CATEGORY_AFFINITY_SQL = f"""
WITH {_products_cte()},
lab AS (SELECT DISTINCT l.receipt_no, p.category
        FROM receipt_lines l JOIN products p USING (product_id) WHERE l.receipt_no IS NOT NULL),
n AS (SELECT count(DISTINCT receipt_no) AS n FROM lab),
cats AS (SELECT DISTINCT receipt_no, category FROM lab
         WHERE category IS NOT NULL AND receipt_no IS NOT NULL),
single AS (SELECT category, count(*) AS f FROM (SELECT DISTINCT receipt_no, category FROM lab
                                                 WHERE category IS NOT NULL) GROUP BY 1),
pairs AS (SELECT a.category AS category_a, b.category AS category_b, count(*) AS baskets
          FROM cats a JOIN cats b ON a.receipt_no = b.receipt_no AND a.category < b.category
          GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT category_a, category_b, baskets, CAST(baskets AS DOUBLE) / n AS support,
       (CAST(baskets AS DOUBLE) / n) / ((CAST(sa.f AS DOUBLE) / n) * (CAST(sb.f AS DOUBLE) / n))
         AS lift
FROM pairs CROSS JOIN n JOIN single sa ON sa.category = category_a
JOIN single sb ON sb.category = category_b
"""

SHOP_CATEGORY_AFFINITY_SQL = f"""
WITH {_products_cte()},
lab AS (SELECT DISTINCT TRY_CAST(NULLIF(regexp_extract(l.shop, '[0-9]+'), '') AS INTEGER) AS shop_id,
               l.receipt_no, p.category
        FROM receipt_lines l JOIN products p USING (product_id) WHERE l.receipt_no IS NOT NULL),
lab2 AS (SELECT * FROM lab WHERE shop_id IS NOT NULL),
n AS (SELECT shop_id, count(DISTINCT receipt_no) AS n FROM lab2 GROUP BY 1),
single AS (SELECT shop_id, category, count(DISTINCT receipt_no) AS f FROM lab2
           WHERE category IS NOT NULL GROUP BY 1, 2),
pairs AS (SELECT a.shop_id, a.category AS category_a, b.category AS category_b, count(*) AS baskets
          FROM (SELECT DISTINCT shop_id, receipt_no, category FROM lab2 WHERE category IS NOT NULL) a
          JOIN (SELECT DISTINCT shop_id, receipt_no, category FROM lab2 WHERE category IS NOT NULL) b
            ON a.shop_id = b.shop_id AND a.receipt_no = b.receipt_no AND a.category < b.category
          GROUP BY 1, 2, 3 HAVING count(*) >= 2)
SELECT p.shop_id, category_a, category_b, baskets, CAST(baskets AS DOUBLE) / n.n AS support,
       (CAST(baskets AS DOUBLE) / n.n) / ((CAST(sa.f AS DOUBLE) / n.n) * (CAST(sb.f AS DOUBLE) / n.n))
         AS lift
FROM pairs p JOIN n USING (shop_id)
JOIN single sa ON sa.shop_id = p.shop_id AND sa.category = category_a
JOIN single sb ON sb.shop_id = p.shop_id AND sb.category = category_b
"""

BASKET_RULE_LIFT_MATCHES_SQL = _itemsets_sql("description", "0.001") + _RULES_TAIL + """,
held AS (SELECT receipt_no, items FROM baskets)
SELECT h.receipt_no, r.consequent[1] AS item, max(r.lift) AS lift, count(*) AS rules
FROM held h JOIN rules r
  ON r.confidence >= 0.3 AND r.lift > 1 AND list_has_all(h.items, r.antecedent)
     AND NOT list_contains(h.items, r.consequent[1])
GROUP BY 1, 2
"""
