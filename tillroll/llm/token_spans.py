"""Token counts per section of each document, from one encoding of the whole document.

Encoding sections one by one gives other tokens than the document has. Here each document
is encoded once, with the characters that every token covers, and the tokens are joined to
the sections by interval: a token counts for the section that holds its first character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tillroll.llm.batches import chunks
from tillroll.llm.pieces import encoder_for, shipped
from tillroll.session import ship_package


def section_starts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Where sections start in the joined texts, and the text of each.

    A line with its line break is one section; a text has at least one.
    """
    chars = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    after = np.flatnonzero(chars == ord("\n")) + 1
    after = after[~np.isin(after, bounds)]
    owner = np.searchsorted(bounds, after, side="right") - 1
    starts = np.concatenate([bounds[:-1], after])
    owners = np.concatenate([np.arange(len(texts)), owner])
    order = np.lexsort((starts, owners))
    return starts[order], owners[order]


def section_token_counts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """One row per line of each document with the tokens that belong to it.

    ``n_tokens`` counts tokens whose first character lies in the section, so the sections of
    a document add up to its tokens. ``n_crossing`` of them run on into a later section.
    ``start`` and ``stop`` are characters of the document. A null or empty text has one empty
    section. Repeated rows are counted each for itself. Other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    name = shipped(spark, tokenizer_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(name)
        for batch in batches:
            keys, column = batch.columns
            for a, b in chunks(column):
                texts = [t or "" for t in column.slice(a, b - a).to_pylist()]
                _, first, last, at = encoder.encode(texts, spans=True)
                starts, owners = section_starts(texts)
                bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
                shift = np.repeat(bounds[:-1], np.diff(at))
                home = np.searchsorted(starts, first + shift, side="right") - 1
                final = np.searchsorted(starts, last + shift - 1, side="right") - 1
                stops = np.minimum(np.append(starts[1:], bounds[-1]), bounds[owners + 1])
                first_of = np.searchsorted(owners, np.arange(len(texts)))
                yield pa.RecordBatch.from_arrays([
                    keys.take(pa.array(owners + a)),
                    pa.array((np.arange(len(starts)) - first_of[owners]).astype(np.int32)),
                    pa.array(starts - bounds[owners]), pa.array(stops - bounds[owners]),
                    pa.array(np.bincount(home, minlength=len(starts))),
                    pa.array(np.bincount(home[final > home], minlength=len(starts))),
                ], [id_col, "section", "start", "stop", "n_tokens", "n_crossing"])

    schema = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType),
        T.StructField("section", T.IntegerType()), T.StructField("start", T.LongType()),
        T.StructField("stop", T.LongType()), T.StructField("n_tokens", T.LongType()),
        T.StructField("n_crossing", T.LongType())])
    return docs.select(id_col, text_col).mapInArrow(count, schema)
