"""Runnable corpus jobs: each reads the tables in a folder and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.chat import format_chats
from tillroll.llm.filter_audit import audit_filters
from tillroll.llm.language import held_out, identify_languages, learn_languages
from tillroll.llm.lexicon import encode_and_decode
from tillroll.llm.license_scan import scan_licenses
from tillroll.llm.near_duplicates import near_duplicates
from tillroll.llm.page_templates import extract_texts
from tillroll.llm.phrase_index import contamination
from tillroll.llm.resampling import importance_sample
from tillroll.llm.token_files import read_token_files, write_token_files
from tillroll.llm.token_spans import section_token_counts
from tillroll.llm.top_k import top_k
from tillroll.llm.url_filter import Rule, judge_urls
from tillroll.session import work_dir

URL_RULES = [Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"),
             Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/")]

LICENSE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_file(file: str) -> str:
    """A vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector, on components in steps of 1/64."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("long"))
    whole = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    vectors = _read(spark, folder, "embeddings").where(whole).select("vec_id", scaled.alias("vector"))
    return top_k(vectors, F.expr("id % 20 = 0"), 20)


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every maximal logged conversation as one training text."""
    return format_chats(_read(spark, folder, "conversations"))


def section_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens per line of every document."""
    return section_token_counts(_read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the decoded text."""
    encoded = encode_and_decode(_read(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(ids, 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and list what the files hold of each."""
    path = work_dir(spark, "token-files")
    write_token_files(_read(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of the site rules on every page."""
    return judge_urls(_read(spark, folder, "pages"), URL_RULES)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates(_read(spark, folder, "documents"), width=2)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat passages of the benchmark, word for word."""
    found = contamination(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _read(spark, folder, "documents")
    model = learn_languages(docs.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "ambiguous")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page."""
    return extract_texts(_read(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def filter_order_effects(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove from every source, in each order they may run in."""
    return audit_filters(_read(spark, folder, "documents"), _read(spark, folder, "labels"))


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The tenth of all documents whose words are most like the benchmark's, drawn at random."""
    return importance_sample(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"), longest=1)


def declared_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that documents declare."""
    return scan_licenses(_read(spark, folder, "documents"), LICENSE_PHRASES)
