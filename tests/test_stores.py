"""Publishing to a store by format name: a made-up store stands in for an external database."""

import json
import os
import sys
import uuid

import pytest
from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, WriterCommitMessage

from tillroll.operators import reports as rp
from tillroll.operators.catalog import catalog_load
from tillroll.plans import jobs
from tillroll.sources.sinks import ReplaceNotConfirmedError

# Spark's Python workers can't import this file, so its classes are sent to them whole.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class JsonStore(DataSource):
    """Keeps each write as JSON lines in the folder that the option ``at`` names."""

    @classmethod
    def name(cls):
        return "jsonstore"

    def schema(self):
        return "product_id bigint, amount bigint, description string"

    def reader(self, schema):
        return StoreReader(self.options["at"])

    def writer(self, schema, overwrite):
        return StoreWriter(self.options["at"], overwrite)


class StoreReader(DataSourceReader):
    def __init__(self, at):
        self.at = at

    def read(self, partition):
        for name in sorted(os.listdir(self.at)):
            with open(f"{self.at}/{name}") as f:
                yield from (tuple(json.loads(row)) for row in f)


class StoreWriter(DataSourceWriter):
    def __init__(self, at, overwrite):
        self.at, self.overwrite = at, overwrite

    def write(self, iterator):
        rows = "".join(json.dumps(list(row)) + "\n" for row in iterator)
        with open(f"{self.at}/new-{uuid.uuid4().hex}", "w") as f:
            f.write(rows)
        return WriterCommitMessage()

    def commit(self, messages: list[WriterCommitMessage]):
        for name in os.listdir(self.at):
            if name.startswith("new-"):
                os.rename(f"{self.at}/{name}", f"{self.at}/row-{name[4:]}")
            elif self.overwrite:
                os.remove(f"{self.at}/{name}")


def test_products_are_replaced_only_when_confirmed(spark, fixture_tables, scratch):
    lines, catalog = fixture_tables
    spark.dataSource.register(JsonStore)
    with open(f"{scratch}/row-old", "w") as f:
        f.write(json.dumps([7, 1, "old"]) + "\n")
    with pytest.raises(ReplaceNotConfirmedError):
        jobs.publish_product_store(lines, catalog, "jsonstore", {"at": scratch})
    assert os.listdir(scratch) == ["row-old"]
    for _ in range(2):
        stored = jobs.publish_product_store(lines, catalog, "jsonstore", {"at": scratch}, confirm_replace=True)
        rows = sorted(map(tuple, stored.collect()))
        assert [r[:2] for r in rows] == [(1, 4), (2, 1), (3, 3), (4, 2), (5, 1)]
    best = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert best == [tuple(r) for r in rp.top_products(lines, catalog_load(catalog)).collect()]
