"""Missing or malformed values of receipt lines, filled in from the other lines of the receipt."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import is_clock_time, receipt_month
from tillroll.operators.quality import LINE_COLUMNS


def usable_values() -> dict[str, Column]:
    """When the shop, time and month of a line can be used."""
    return {"shop": F.col("shop").isNotNull(), "receipt_time": is_clock_time("receipt_time"),
            "year_month": receipt_month("year_month").isNotNull()}


def repair_lines(lines: DataFrame) -> DataFrame:
    """All lines with their ten columns, and ``repaired``, how many values were filled in.

    An unusable shop, time or month takes the usable value of most lines of its receipt (ties: the
    first by code point), or stays if there is none. A receipt is a receipt number, without spaces
    at its ends, within one source file. Lines without a number are left as they are.
    """
    usable = usable_values()
    number = F.trim("receipt_no")
    keyed = lines.select(*LINE_COLUMNS, F.when(number != "", number).alias("receipt"))
    key = ["source_file", "receipt"]
    broken = keyed.where(F.col("receipt").isNotNull() & ~(usable["shop"] & usable["receipt_time"] & usable["year_month"]))
    # Only receipts with something to repair are counted, value by value, so large ones are no bottleneck.
    values = F.array(*(F.struct(F.lit(c).alias("field"), F.when(ok, F.col(c)).alias("value")) for c, ok in usable.items()))
    counted = (keyed.join(broken.select(*key).distinct(), key, "left_semi").select(*key, F.inline(values))
               .where("value is not null").groupBy(*key, "field", "value").agg(F.count("*").alias("n")))
    best = counted.groupBy(*key).agg(*(
        F.min(F.when(F.col("field") == c, F.struct(-F.col("n"), "value"))).getField("value").alias(f"best_{c}") for c in usable))
    fills = {c: ~ok & F.col(f"best_{c}").isNotNull() for c, ok in usable.items()}
    filled = {c: F.when(fill, F.col(f"best_{c}")).otherwise(F.col(c)).alias(c) for c, fill in fills.items()}
    repaired = sum((fill.cast("int") for fill in fills.values()), F.lit(0)).alias("repaired")
    return keyed.join(best, key, "left").select(*(filled.get(c, F.col(c)) for c in LINE_COLUMNS), repaired)


# SQL (DuckDB) stating the expected result, over the table receipt_lines.
_USABLE = {"shop": "shop IS NOT NULL", "receipt_time": "regexp_matches(receipt_time, '^([0-9]|[01][0-9]|2[0-3]):[0-5][0-9]$')",
           "year_month": "regexp_matches(year_month, '^[0-9]{4}-?(0[1-9]|1[0-2])$')"}
_BEST = ", ".join(f"""b_{c} AS (
  SELECT source_file, receipt, first({c} ORDER BY n DESC, {c}) AS best_{c}
  FROM (SELECT source_file, receipt, {c}, count(*) AS n FROM l WHERE {ok} GROUP BY ALL) GROUP BY 1, 2)""" for c, ok in _USABLE.items())
_FILLED = {c: f"coalesce(NOT ({ok}), true) AND best_{c} IS NOT NULL" for c, ok in _USABLE.items()}
RECEIPT_LINE_REPAIR_SQL = f"""
WITH l AS (SELECT *, nullif(trim(receipt_no, ' '), '') AS receipt FROM receipt_lines), {_BEST}
SELECT {', '.join(f"CASE WHEN {_FILLED[c]} THEN best_{c} ELSE {c} END" if c in _FILLED else c for c in LINE_COLUMNS)},
       {' + '.join(f'CAST({fill} AS INTEGER)' for fill in _FILLED.values())} AS repaired
FROM l {' '.join(f'LEFT JOIN b_{c} USING (source_file, receipt)' for c in _USABLE)}
"""
