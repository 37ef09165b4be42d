"""Ordered dense ids: 0..n-1 in the requested order, whatever the partitioning."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.functions.ids import dense_index, with_ordered_id


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.tuples(st.integers(0, 5), st.text("abc", max_size=3)), max_size=60,
                       unique=True),
       parts=st.integers(1, 7))
def test_ids_follow_the_order(spark, values, parts):
    df = spark.createDataFrame(values, "freq int, label string").repartition(parts)
    ranked = with_ordered_id(df, [F.desc("freq"), F.asc("label")], "id").collect()
    by_id = sorted(ranked, key=lambda r: r.id)
    assert [r.id for r in by_id] == list(range(len(values)))
    assert [(r.freq, r.label) for r in by_id] == sorted(values, key=lambda v: (-v[0], v[1]))


def test_dense_index_is_injective_and_compact(spark):
    ids = [2**40 + 7, 5, 2**33, 5, 17]
    df = spark.createDataFrame([(i,) for i in ids] + [(None,)], "product_id bigint")
    index = {r.product_id: r.item for r in dense_index(df, "product_id", "item").collect()}
    assert sorted(index) == sorted(set(ids))
    assert sorted(index.values()) == list(range(len(set(ids))))
