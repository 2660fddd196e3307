"""Apply one corpus operator to a folder of Parquet tables, and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyway.llm import queries
from tallyway.session import build_session
from tallyway.sources import files

QUERIES = {
    query.__name__: query
    for query in (
        queries.near_duplicates,
        queries.repeated_passages,
        queries.repeated_lines,
        queries.embedding_neighbours,
        queries.source_mix,
        queries.archived_pages,
        queries.document_shards,
        queries.benchmark_overlap,
        queries.packed_tokens,
        queries.document_languages,
        queries.document_toxicity,
        queries.benchmark_search,
        queries.conversation_prefixes,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query and publish its output folder atomically."""
    parser = argparse.ArgumentParser(prog="python -m tallyway.llm", description=__doc__)
    parser.add_argument("query", choices=list(QUERIES))
    parser.add_argument("tables_dir")
    parser.add_argument("output_dir")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    with files.publishing(spark, args.output_dir) as staging_dir:
        QUERIES[args.query](spark, args.tables_dir).write.parquet(staging_dir)


if __name__ == "__main__":
    main()
