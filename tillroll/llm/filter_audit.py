"""How document filters overlap: what each removes in every order they may run in.

Documents that fail the same filters behave alike in every order, so they are counted first, as
one mask cell per part of the corpus. Each cell is then folded over all orders of the filters,
and the counts of the cells are summed per step.
"""

from __future__ import annotations

import re
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import work_dir


def text_failures(text: Column, least_words: int = 50, least_distinct: int = 65,
                  most_capitals: int = 5, symbols: str = "#$%&*|") -> dict[str, Column]:
    """Conditions under which a text fails: few words, repeated words, capitals, symbols.

    Words are runs without ASCII white space. ``least_distinct`` is the percentage of distinct
    words, and ``most_capitals`` that of A-Z among all characters. The filters are named A to D.
    """
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {"A": F.size(words) < least_words,
            "B": 100 * F.size(F.array_distinct(words)) < least_distinct * F.size(words),
            "C": 100 * capitals > most_capitals * F.length(text),
            "D": text.rlike(f"[{re.escape(symbols)}]")}


def failed_filters(docs: DataFrame, failures: dict[str, Column], copies: str, id_col: str = "doc_id",
                   text_col: str = "text", part_col: str = "source") -> DataFrame:
    """Which filters each document fails: id, part, failed, n.

    ``failures`` maps one-letter filter names to conditions, and the filter ``copies`` fails
    texts that a smaller id has too, anywhere in ``docs``. ``failed`` joins the letters, and ``n``
    counts repeated rows. Null texts are empty, and a null part is an empty string.
    """
    marks = F.concat(*(F.when(c, F.lit(name)).otherwise(F.lit("")) for name, c in failures.items()))
    path = work_dir(docs.sparkSession, "failed-filters")
    (docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                 marks.alias("failed"), F.sha2(F.coalesce(text_col, F.lit("")), 256).alias("digest"))
     .write.parquet(path))
    rows = docs.sparkSession.read.parquet(path)
    # The first document of each text is looked up by its own id, so copies need not meet.
    firsts = rows.where("id is not null").groupBy("digest").agg(F.min("id").alias("id")).withColumn("is_first", F.lit(True))
    copied = F.col("id").isNotNull() & F.col("is_first").isNull()
    return (rows.groupBy("id", "digest", "part", "failed").agg(F.count("*").alias("n"))
            .join(firsts, ["id", "digest"], "left")
            .select("id", "part", F.concat("failed", F.when(copied, F.lit(copies)).otherwise(F.lit(""))).alias("failed"), "n"))


def filter_interactions(failed: DataFrame, filters: str) -> DataFrame:
    """What each filter does in every order: one row per part, ``filter_order`` and ``step``.

    ``failed`` has part, failed (the letters of the filters a document fails), n, and the numbers
    of good and toxic documents among them. Per step: ``kept`` after it, ``removed`` by it,
    ``redundant`` (fails its filter, but was removed before), ``unique_fails`` (fails its filter
    only), ``good_lost``, ``toxic_lost``, and ``shapley``, what the step's filter removes summed
    over all orders.
    """
    cells = failed.groupBy("part", "failed").agg(*(F.sum(c).alias(c) for c in ("n", "good", "toxic")))
    orders = F.array(*(F.lit("".join(p)) for p in permutations(filters)))
    steps = F.array(*(F.lit(i + 1) for i in range(len(filters))))

    def fails(order: Column, step: Column) -> Column:
        return F.col("failed").contains(F.substring(order, step, F.lit(1)))

    def folded(order: Column) -> Column:
        # The step that removes the cell, or one beyond the last.
        at = F.aggregate(steps, F.lit(len(filters) + 1),
                         lambda found, step: F.when(fails(order, step), F.least(found, step)).otherwise(found))

        def effect(step: Column) -> Column:
            counts = {"kept": (at > step, "n"), "removed": (at == step, "n"),
                      "redundant": ((at < step) & fails(order, step), "n"),
                      "unique_fails": (F.col("failed") == F.substring(order, step, F.lit(1)), "n"),
                      "good_lost": (at == step, "good"), "toxic_lost": (at == step, "toxic")}
            return F.struct(order.alias("filter_order"), step.alias("step"),
                            *(F.when(c, F.col(n)).otherwise(F.lit(0)).alias(k) for k, (c, n) in counts.items()))

        return F.transform(steps, effect)

    effects = cells.select("part", F.inline(F.flatten(F.transform(orders, folded))))
    merged = effects.groupBy("part", "filter_order", "step").agg(
        *(F.sum(c).alias(c) for c in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")))
    same_filter = Window.partitionBy("part", F.substring("filter_order", F.col("step"), F.lit(1)))
    return merged.withColumn("shapley", F.sum("removed").over(same_filter))


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  part_col: str = "source") -> DataFrame:
    """The interactions of the four text filters and the filter of copies, per part of ``docs``.

    ``labels`` has the id, quality and toxic; a document is good or toxic if any of its labels
    says 1. Extra columns are not read. An empty table has no parts and so no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    failed = failed_filters(docs, text_failures(text), "E", id_col, text_col, part_col)
    marked = labels.groupBy(F.col(id_col).alias("id")).agg(
        *(F.max((F.col(c) == 1).cast("long")).alias(n) for c, n in (("quality", "good"), ("toxic", "toxic"))))
    counts = [(F.coalesce(c, F.lit(0)) * F.col("n")).alias(c) for c in ("good", "toxic")]
    return filter_interactions(failed.join(marked, "id", "left").select("part", "failed", "n", *counts), "ABCDE")
