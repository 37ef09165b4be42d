"""Allow and block rules on hosts and paths, found for all urls by a sort-merge range join.

With its labels reversed, a host and all its subdomains share a prefix, so a rule covers one
interval of the sorted hosts. Urls are range-partitioned and sorted by reversed host, then
swept once: a stack holds the rules whose intervals are open, each nested in the one below.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.session import ship_package

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    def __str__(self) -> str:
        return self.host + self.path


def reversed_key(host: str) -> str:
    return ".".join(reversed(host.split("."))) + "."


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment, in lower case."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(found, F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def sweep(keys: list[str], paths: list[str], rules: list[tuple[str, Rule]]) -> Iterator[Rule | None]:
    """The longest fitting rule of each url; urls and rules are sorted by reversed host.

    Of rules with equal text the one that blocks wins.
    """
    stack: list[tuple[str, Rule]] = []
    coming = 0
    for key, path in zip(keys, paths, strict=True):
        while coming < len(rules) and rules[coming][0] <= key:
            while stack and not rules[coming][0].startswith(stack[-1][0]):
                stack.pop()
            stack.append(rules[coming])
            coming += 1
        while stack and not key.startswith(stack[-1][0]):
            stack.pop()
        yield max((r for _, r in stack if path.startswith(r.path)),
                  key=lambda r: (len(str(r)), r.host, r.verdict == "block"), default=None)


def judge_urls(pages: DataFrame, rules: list[Rule], default: str = "allow",
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """The verdict on every url: id, host, path, the deciding ``rule`` and ``verdict``.

    The longest fitting rule decides; without one, ``rule`` is null and ``default`` holds. A
    url that is null or has no ``://`` has an empty host and path, which no rule fits. Every
    row is judged, repeated ones too. Other columns are not read.
    """
    ship_package(pages.sparkSession)
    ordered = sorted((reversed_key(r.host), r) for r in map(Rule._make, rules))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, hosts, paths, keys = batch.columns
            found = list(sweep(keys.to_pylist(), paths.to_pylist(), ordered))
            yield pa.RecordBatch.from_arrays(
                [ids, hosts, paths, pa.array([r and str(r) for r in found], pa.string()),
                 pa.array([r.verdict if r else default for r in found], pa.string())],
                [id_col, "host", "path", "rule", "verdict"])

    host = url_host(F.col(url_col))
    labels = F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))
    urls = pages.select(id_col, host.alias("host"), url_path(F.col(url_col)).alias("path"),
                        labels.alias("key"))
    schema = T.StructType([T.StructField(id_col, pages.schema[id_col].dataType)]
                          + [T.StructField(c, T.StringType()) for c in ("host", "path", "rule", "verdict")])
    # Path and id in the range key split a host that holds many of the rows.
    return (urls.repartitionByRange("key", "path", id_col).sortWithinPartitions("key")
            .mapInArrow(judge, schema))
