"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import work_dir


def written(rows: DataFrame, name: str) -> DataFrame:
    """The same rows, written to a new folder and read from there."""
    path = work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Point neighbours of each node at its smallest neighbour: larger ones, or smaller ones."""
    if large:
        links = links.union(links.select("b", "a"))
    # Once written, these rows are a table of known size. Spark then sends a small one to all
    # tasks, and splits the join with a large one where a hot node has many links.
    least = written(links.groupBy("a").agg(F.min("b").alias("least")), "least-neighbours")
    joined = links.join(least, "a").select("a", "b", F.least("a", "least").alias("root"))
    moved = (joined.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")) if large
             else joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b")))
    return moved.where("a != b").distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: node, root.

    ``links`` has two columns of ids; direction, repeats and self-links don't matter, and links
    with a null end are left out. Nodes that are their own root are not listed. Alternates
    large-star and small-star steps, which shorten all paths at once, until nothing moves.
    """
    a, b = (F.col(c) for c in links.columns)
    links = (links.where(a.isNotNull() & b.isNotNull() & (a != b))
             .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct().checkpoint())
    state = None
    while True:
        links = _star(_star(links, large=True), large=False).checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
