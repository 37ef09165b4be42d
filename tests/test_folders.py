"""Upload folders read by path and landed as streams, with stops."""

import os

import pytest
from tillroll.sources import folders as fd


def _drop(rows, folder):
    for r in rows:
        target = f"{folder}/{r.path}"
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as f:
            f.write(r.content.encode() if isinstance(r.content, str) else r.content)


def _rows(df):
    return sorted(map(str, df.collect()))


def test_paths_are_relative_however_the_folder_is_written(spark, scratch):
    os.makedirs(f"{scratch}/in/a")
    with open(f"{scratch}/in/a/b.csv", "w") as f:
        f.write("x")
    for folder in (f"{scratch}/in", f"{scratch}//in/", f"file://{scratch}/./in", f"{scratch}/in/../in"):
        assert [r.path for r in fd.read_upload_folder(spark, folder).collect()] == ["a/b.csv"]
    elsewhere = fd.read_upload_folder(spark, os.path.relpath(f"{scratch}/in")).first().path
    assert elsewhere.endswith("/in/a/b.csv")
