"""Corpora as files of token ids: documents in id order, in checksummed, range-coded blocks.

A token file set is a Parquet folder with one row per run of documents, so that Spark's committer
decides which attempt of a task counts and any store that Spark writes to will do. Rows follow the
order of ``part`` and ``first``. Each names its documents and their lengths, and has one block,
or more if a single document is longer than a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.batches import chunks
from tillroll.llm.pieces import encoder_for, shipped
from tillroll.llm.range_coder import BLOCK_IDS, decode_block, encode_block
from tillroll.session import ship_package

_BLOCK_BYTES = 3 << 20


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the ids of every whole text to a new folder ``path``, in ascending id order.

    ``end_id`` follows each document. A null or empty text has that id alone. Rows that share
    an id follow each other in the order of their texts; a null id comes first.
    """
    ship_package(docs.sparkSession)
    name = shipped(docs.sparkSession, tokenizer_path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, first = encoder_for(name), TaskContext.get().partitionId(), 0
        for batch in batches:
            keys, column = batch.columns
            for a, b in chunks(column, _BLOCK_BYTES):
                ids, at = encoder.encode([t or "" for t in column.slice(a, b - a).to_pylist()])
                ids = np.insert(ids, at[1:], end_id)
                rows = pa.array([0, b - a], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part]), pa.array([first]),
                     pa.ListArray.from_arrays(rows, keys.slice(a, b - a)),
                     pa.ListArray.from_arrays(rows, pa.array(np.diff(at) + 1)),
                     pa.array([[encode_block(ids[i:i + BLOCK_IDS]) for i in range(0, len(ids), BLOCK_IDS)]], pa.list_(pa.binary()))],
                    ["part", "first", "docs", "sizes", "blocks"])
                first += len(ids)

    schema = T.StructType([
        T.StructField("part", T.LongType()), T.StructField("first", T.LongType()),
        T.StructField("docs", T.ArrayType(docs.schema[id_col].dataType)),
        T.StructField("sizes", T.ArrayType(T.LongType())), T.StructField("blocks", T.ArrayType(T.BinaryType()))])
    (docs.select(id_col, text_col).repartitionByRange(id_col)
     .sortWithinPartitions(id_col, text_col).mapInArrow(write, schema).write.parquet(path))


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """The documents of a token file set, with checked blocks.

    ``start`` is the number of ids of all documents before; ``ids`` holds the ids as
    little-endian unsigned 32-bit integers.
    """
    ship_package(spark)
    blocks = spark.read.parquet(path)
    totals = (blocks.select("part", F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x)
                            .alias("n")).groupBy("part").agg(F.sum("n").alias("n"))
              .orderBy("part").collect())  # one number per written partition
    before = dict(zip([r.part for r in totals], accumulate([0] + [r.n for r in totals]), strict=False))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                part, first, keys, sizes, held = (c[i] for c in batch.columns)
                ids = np.concatenate([decode_block(b) for b in held.as_py()])
                sizes = sizes.values.to_numpy()
                ends = np.cumsum(sizes)
                data = pa.py_buffer(ids.astype("<u4").tobytes())
                offsets = np.concatenate([[0], 4 * ends]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [keys.values, pa.array(before[part.as_py()] + first.as_py() + ends - sizes),
                     pa.Array.from_buffers(pa.binary(), len(sizes),
                                           [None, pa.py_buffer(offsets.tobytes()), data])],
                    [id_col, "start", "ids"])

    schema = T.StructType([T.StructField(id_col, blocks.schema["docs"].dataType.elementType),
                           T.StructField("start", T.LongType()), T.StructField("ids", T.BinaryType())])
    return blocks.select("part", "first", "docs", "sizes", "blocks").mapInArrow(read, schema)
