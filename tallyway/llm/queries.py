"""Queries that apply each corpus operator to a full table, given a session and a table folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyway.llm.decontamination import find_contamination
from tallyway.llm.language import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from tallyway.llm.lexical_index import build_lexical_index
from tallyway.llm.lexical_search import search
from tallyway.llm.lines import deduplicate_lines
from tallyway.llm.mixing import MixConfig, mix_sources
from tallyway.llm.neighbours import build_index, find_nearest_neighbours
from tallyway.llm.packing import read_packed_sequences, write_packed_sequences
from tallyway.llm.prefix_trie import build_prefix_trie
from tallyway.llm.rows import utf8, join_labels
from tallyway.llm.sharding import assign_shards, shard_for_key
from tallyway.llm.simhash import find_near_duplicate_groups
from tallyway.llm.substrings import remove_repeated_passages
from tallyway.llm.toxicity import score_toxicity, train_toxicity_model
from tallyway.llm.warc_reader import read_archives, resolve_revisits
from tallyway.llm.warc_writer import PAGE_FIELD, write_archives
from tallyway.sources import scratch
from tallyway.sources.tables import ensure_min_parallelism

# Sample 125% of the corpus tokens, split as evenly as a cap of two epochs per source allows.
EVEN_MIX = MixConfig(
    target_entropy=1.0, max_epochs=2.0, budget_share=1.25, minor_share=0.05
)


def read_corpus_table(
    spark: SparkSession, folder: str, name: str, *columns: str
) -> DataFrame:
    """Read ``columns`` (default: all) of ``<folder>/<name>.parquet``, spread across all cores."""
    path = f"{folder}/{name}.parquet"
    return ensure_min_parallelism(
        spark.read.parquet(path).select(*columns or "*"), path
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word-trigram SimHash and its group at Hamming distance <= 2."""
    return find_near_duplicate_groups(
        _read_texts(spark, folder), shingle_words=3, max_distance=2
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document stats on removing 50-byte substrings seen in an earlier document."""
    n_bytes = F.length(utf8()).cast("long")
    return remove_repeated_passages(_read_texts(spark, folder), min_bytes=50).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document stats on removing lines of 10+ characters seen in an earlier document."""
    deduplicated = deduplicate_lines(
        _read_texts(spark, folder), min_chars=10, min_documents=2
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2(utf8(), 256).alias("kept_sha256")
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours among all vectors for each ``vec_id`` divisible by 50."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return find_nearest_neighbours(
        build_index(vectors), vectors.filter("vec_id % 50 = 0"), k=5
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Sample documents evenly across sources, targeting 125% of the corpus word count."""
    return mix_sources(read_corpus_table(spark, folder, "documents"), EVEN_MIX)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each page's record metadata."""
    archive_path = scratch.new_scratch_path(spark)
    write_archives(
        read_corpus_table(spark, folder, "pages", "page_id", "url", "html"),
        archive_path,
    )
    records = read_archives(spark, archive_path).select(
        F.try_element_at("headers", F.lit(PAGE_FIELD.lower()))
        .cast("long")
        .alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "record_id",
        "refers_to",
    )
    metadata_columns = ["page_id", "payload_bytes", "payload_digest"]
    return resolve_revisits(scratch.save(records), metadata_columns).selectExpr(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        "if(refers_to is null, null, original.page_id) as refers_to",
    )


def document_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Return each document's shard and slot, plus its shard if one more shard were added."""
    doc_metadata = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id",
        (F.length(utf8()).cast("long") + 1).alias("size"),
        F.crc32(utf8()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    grown_shard = shard_for_key("doc_id", shards + 1)
    return assign_shards(doc_metadata, shards).withColumn("grown_shard", grown_shard)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each document's 13-gram overlap with the benchmark and summarize matched items."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return find_contamination(_read_texts(spark, folder), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def packed_tokens(
    spark: SparkSession, folder: str, vocabulary: str | None = None
) -> DataFrame:
    """Tokenize all documents and pack them into sequences of 2,048 token ids."""
    return pack_in_working_storage(_read_texts(spark, folder), vocabulary)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out from training."""
    docs = read_corpus_table(spark, folder, "documents", "doc_id", "text", "lang")
    predictions = identify_languages(docs, train_language_model_with_holdout(docs))
    return predictions.select(
        "doc_id", _is_holdout().alias("held_out"), "lang_pred", "score"
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on 80% of the labels."""
    held_out = F.crc32(utf8("doc_id")) % 5 == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out)
    docs = _read_texts(spark, folder)
    model = train_toxicity_model(join_labels(docs, labels.select("doc_id", "toxic")))
    predictions = score_toxicity(docs, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each benchmark item."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return search(build_lexical_index(_read_texts(spark, folder)), benchmark, k=10)


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct conversation prefix and the tokens saved by computing it only once."""
    return build_prefix_trie(
        spark.read.parquet(f"{folder}/conversations.parquet")
    ).nodes


def train_language_model_with_holdout(docs: DataFrame) -> LanguageModel:
    """Train on two thirds of the documents, holding out the rest for evaluation."""
    return train_language_model(docs.filter(~_is_holdout()))


def pack_in_working_storage(
    docs: DataFrame, vocabulary: str | None = None
) -> DataFrame:
    """Write packed sequences to session-scoped scratch storage and read them back."""
    spark = docs.sparkSession
    folder = scratch.new_scratch_path(spark)
    write_packed_sequences(docs, folder, vocabulary or default_vocabulary_path())
    return read_packed_sequences(spark, folder)


def default_vocabulary_path() -> str:
    """Return the path of the multilingual byte-level BPE vocabulary in ``$TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise FileNotFoundError(
            "name a vocabulary file, or set TOKENIZER_DIR to their folder"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus_table(spark, folder, "documents", "doc_id", "text")


def _is_holdout() -> Column:
    return F.crc32(utf8("doc_id")) % 3 == 1
