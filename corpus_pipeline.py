"""From raw documents to training tokens: the stages of the corpus pipeline, in order.

Each stage takes (spark, docs, folder) and returns what the next one reads. All but the last
keep the columns of ``docs``. A stage's result is written before the next one starts, so a stop
or a lost executor never sets the run back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.jobs import tokenizer_file
from tillroll.llm.language import UNKNOWN, identify_languages, learn_languages
from tillroll.llm.lexicon import encode_and_decode
from tillroll.llm.near_duplicates import near_duplicates
from tillroll.llm.phrase_index import contamination
from tillroll.session import work_dir


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """Documents with a number in the order of their ids, which differs where texts do, and its column."""
    name = "row"
    while name in docs.columns:
        name += "_"
    return docs.withColumn(name, F.expr(
        "cast(doc_id as decimal(19)) * 10000000000000000000BD + (xxhash64(text) & 9223372036854775807L)")), name


def identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that their labels teach.

    Those without letters, or between two languages, go.
    """
    # Numbered columns can't clash with those that are added here.
    plain = docs.toDF(*(f"column{i}" for i in range(len(docs.columns))))
    found = identify_languages(plain, learn_languages(docs), text_col=f"column{docs.columns.index('text')}")
    return found.where((F.col("lang_pred") != UNKNOWN) & ~F.col("ambiguous")).select(plain.columns).toDF(*docs.columns)


def deduplicated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles.

    The one with the smallest id stays, and of rows that repeat id and text, one.
    """
    rows, row = _numbered(docs)
    dropped = near_duplicates(rows, id_col=row).where(~F.col("kept")).select(row).distinct()
    return rows.join(dropped, row, "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def decontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth repeats benchmark passages."""
    passages = spark.read.parquet(f"{folder}/benchmark.parquet")
    rows, row = _numbered(docs)
    dropped = contamination(rows, passages, id_col=row).where("contaminated").select(row).distinct()
    return rows.join(dropped, row, "left_anti").select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document, and the text that they decode to."""
    return encode_and_decode(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [("language", identified), ("near_duplicates", deduplicated),
          ("decontamination", decontaminated), ("encoding", encoded)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    results = work_dir(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{results}/{name}")
        docs = spark.read.parquet(f"{results}/{name}")
    return docs
