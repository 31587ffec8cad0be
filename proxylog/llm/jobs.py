"""Runnable corpus jobs: each takes a session and a folder of tables.

``documents`` has ``doc_id`` and ``text``; ``labels`` marks some of them with
``quality`` and ``toxic``; ``pages`` has ``page_id`` and ``url``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proxylog.llm.collocations import find_collocations
from proxylog.llm.exact_dedup import exact_duplicates
from proxylog.llm.fingerprints import compare_with_edits
from proxylog.llm.lexical_search import rank_documents
from proxylog.llm.licenses import known_licenses, scan_licenses
from proxylog.llm.near_duplicates import near_duplicates
from proxylog.llm.packing import pack_documents
from proxylog.llm.quality import score_quality
from proxylog.llm.sharding import add_shard, assign_shards, shard_tree
from proxylog.llm.token_files import read_token_files, write_token_files
from proxylog.llm.tokens import round_trip_digests
from proxylog.llm.toxicity import score_toxicity
from proxylog.llm.url_filter import Rule, judge_urls, url_host, url_path
from proxylog.sources.storage import scratch_path
from proxylog.sources.tables import read_table

#: Names the folder of vocabulary files, for jobs that are not given one.
TOKENIZER_FOLDER = "TOKENIZER_DIR"

URL_RULES = [
    Rule("allow", "org/"),
    Rule("block", "example.org/es/"),
    Rule("block", "example.org/en/1"),
    Rule("allow", "com/fr/"),
    Rule("block", "com/de/"),
]


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited copy and the next document."""
    return compare_with_edits(read_table(spark, tables_dir, "documents"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place all documents into 24 shards: two regions of three racks with four shards."""
    tree = shard_tree(regions=2, racks=3, shards=4)
    return assign_shards(read_table(spark, tables_dir, "documents"), tree, add_shard(tree))


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by the url rules, else by its host's reputation.

    A page's url ends in the number of the document it was made from, whose
    quality label, if there is one, is the page's outcome.
    """
    pages = read_table(spark, tables_dir, "pages")
    document = F.regexp_extract(url_path(F.col("url")), r"/(\d{1,18})(?:\.html)?/?$", 1)
    seen = pages.select(url_host(F.col("url")).alias("host"), F.when(document != "", document.cast("long")).alias("doc_id"))
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("good"))
    return judge_urls(pages, seen.join(labels, "doc_id"), URL_RULES)


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which document of the same text stays."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))


def scan_document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence texts and notices in all documents."""
    return scan_licenses(read_table(spark, tables_dir, "documents"), known_licenses(spark))


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Location of a vocabulary file; the folder defaults to the environment's."""
    path = os.path.join(folder or os.environ[TOKENIZER_FOLDER], name)
    return path if "://" in path else f"file://{path}"


def pack_all_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), vocabulary_path("byte_bpe_50k.json", tokenizers))


def token_round_trips(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of what they decode to."""
    ranks = vocabulary_path("byte_bpe_multi_50k.tiktoken", tokenizers)
    return round_trip_digests(read_table(spark, tables_dir, "documents"), ranks)


def store_document_tokens(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents' token ids to files and describe what the files hold."""
    folder = scratch_path(spark, "token-files")
    write_token_files(
        read_table(spark, tables_dir, "documents"), folder, vocabulary_path("word_bpe_49k.json", tokenizers), end_id=2
    )
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language in all documents."""
    return find_collocations(read_table(spark, tables_dir, "documents"))


def search_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents closest to each benchmark item, to see what a corpus has of it."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality with a model learnt from the labels."""
    return score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's toxicity with a model learnt from the labels."""
    return score_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near duplicates and its number of links."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
