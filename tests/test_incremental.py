"""Incremental landing: each uploaded file exactly once across runs and stops."""

import pytest
from tillroll.sources.incremental import IncrementalLoader


def test_an_idle_run_and_unreadable_records_are_told_apart(spark, scratch):
    header = "Store,Receipt number,Receipt time,Product ID,Promotion A,Promotion B,Net sales value,Year and month\n"
    # Made-up uploads: one has a record with too few fields, one only its header.
    rows = [("b.csv", 2, f"{header}M 1,r1,7:05,5,,,1.50,2026-01\nM 1,r1\n"), ("a.csv", 1, header)]
    uploads = spark.createDataFrame(rows, "path string, day int, content string").selectExpr(
        "path", "date_add(date'2026-01-01', day)::timestamp_ntz AS modified_at", "length(content)::long AS length", "content")
    loader = IncrementalLoader(spark, scratch)
    assert loader.load(uploads.limit(0)) == {"files": 0, "rows": 0} and loader.read().count() == 0
    assert loader.load(uploads, max_files=1) == {"files": 1, "rows": 0}
    assert [r.path for r in loader.loaded_paths().collect()] == ["a.csv"] and loader.read().count() == 0
    assert loader.load(uploads) == {"files": 1, "rows": 1} and loader.load(uploads)["files"] == 0
    assert [(r.path, r.record, r.reason) for r in loader.quarantine().collect()] == [("b.csv", 2, "field_count")]
