"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the input tables directory.
Every stage except the last preserves its input schema. For the handling of nulls, duplicate rows
and empty tables, see the stage's operator in ``tallyway.llm``.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyway.llm.decontamination import drop_contaminated
from tallyway.llm.language import filter_by_language_score
from tallyway.llm.mixing import mix_sources
from tallyway.llm.packing import write_packed_sequences
from tallyway.llm.queries import (
    EVEN_MIX,
    default_vocabulary_path,
    train_language_model_with_holdout,
    pack_in_working_storage,
    read_corpus_table,
)
from tallyway.llm.rows import unwrap_row, wrap_row
from tallyway.llm.simhash import drop_near_duplicates
from tallyway.session import build_session
from tallyway.sources import files, scratch


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null text, no letters, or a top language score below 0.5."""
    return filter_by_language_score(
        docs, train_language_model_with_holdout(docs), min_score=0.5
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID per near-duplicate cluster, and all rows with a null ID."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Balance the sources by downsampling large ones and upsampling small ones."""
    required_columns = {name: F.col(name) for name in ("doc_id", "text", "source")}
    return unwrap_row(mix_sources(wrap_row(docs, **required_columns), EVEN_MIX))


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including duplicates, and pack the tokens into fixed-length sequences."""
    return pack_in_working_storage(docs)


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("token_packing", pack_tokens),
]


def curate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run every stage except packing on ``documents``, materializing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = scratch.save(stage(spark, docs, sf_dir))
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` and return the packed sequences."""
    return pack_tokens(spark, curate(spark, sf_dir), sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write the packed sequences to a new directory as NumPy files."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("tables_dir")
    parser.add_argument("output_dir")
    parser.add_argument("--vocabulary", help="a .tiktoken, .json or .model file")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    vocabulary_path = args.vocabulary or default_vocabulary_path()
    files.require_absent(spark, args.output_dir)
    write_packed_sequences(
        curate(spark, args.tables_dir), args.output_dir, vocabulary_path
    )


if __name__ == "__main__":
    main()
