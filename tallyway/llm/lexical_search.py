"""Exact top-k BM25 search, term-at-a-time with limited accumulators (Moffat and Zobel, 1996).

Query terms are processed rarest first. Once the remaining terms combined cannot raise a new
document to the k-th best partial score, no more accumulators are created, and the long posting
lists of frequent terms are only probed for documents that already have one.

Only the posting lists of query terms are shuffled, and they are partitioned by query block and
segment. A term that occurs in every document is therefore distributed like the documents
themselves, which avoids skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.llm.lexical_index import (
    DOCUMENTS,
    LexicalIndex,
    extract_terms,
    decode_postings,
)
from tallyway.llm.rows import (
    Batches,
    rows_to_batch,
    iter_groups,
    map_batches,
    iter_runs,
)
from tallyway.operators.ordering import top_k
from tallyway.operators.skew import lookup, default_partition_count, tiled_join
from tallyway.sources import scratch

# Target number of queries per block. A block's queries are scored against a segment together.
BLOCK_QUERIES = 4_096
# Target (block, segment) pairs per task. Each reuses the task's k-th best scores so far to prune.
VISITS_PER_TASK = 8

_SCORES = pa.schema([(name, pa.int64()) for name in ("query", "doc_id", "score")])


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters. Scoring uses integers, so results don't depend on summation order.

    For N documents with L terms in total, a term with document frequency df has weight
    ``floor(1000 * ln((2N + 2) / (2df + 1)))``. It contributes
    ``weight * (10**9 * tf // (1000 * tf + k1_tenths * m))`` to the score of a document of n terms,
    where ``m = 100 - b_percent + b_percent * n * N // L``.
    """

    k1_tenths: int = 8
    b_percent: int = 75

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError("need k1_tenths >= 0 and 0 <= b_percent <= 100")


class ScoredPostingList(NamedTuple):
    """A term's documents in ascending order, its score contribution to each, and their maximum."""

    docs: np.ndarray
    impacts: np.ndarray
    bound: int


def search(
    index: LexicalIndex, queries: DataFrame, k: int = 10, scoring: Bm25 | None = None
) -> DataFrame:
    """Return the top ``k`` documents per ``(item_id, text)`` as ``(item_id, rank, doc_id, score)``.

    Only positive scores are returned, and ties are broken by ascending ``doc_id``. A repeated query
    term counts once per occurrence. Each row is a separate query, even with a null or duplicate
    ``item_id``. A query with no indexed terms, such as a null text, returns no rows. Other columns
    are ignored.
    """
    if k < 1:
        raise ValueError("k must be positive")
    numbered_df = queries.select(
        "item_id", "text", F.monotonically_increasing_id().alias("query")
    )
    query_table = scratch.measure(numbered_df)
    n_blocks = max(1, math.ceil(query_table.count / BLOCK_QUERIES))
    postings_df = _select_query_postings(index, query_table.rows, n_blocks)
    n_partitions = max(
        default_partition_count(postings_df),
        math.ceil(n_blocks * index.n_segments / VISITS_PER_TASK),
    )
    partitioned_df = postings_df.repartition(n_partitions, "block", "segment")
    rank_partition = partial(
        _rank_top_k, k, scoring or Bm25(), index.n_documents, index.n_terms
    )
    sorted_df = partitioned_df.sortWithinPartitions("block", "segment", "df", "term")
    candidates_df = map_batches(sorted_df, rank_partition, _SCORES)
    top_df = top_k(candidates_df, ["query"], [F.desc("score"), "doc_id"], k)
    return top_df.join(query_table.rows, "query").selectExpr(
        "item_id", "pos as rank", "doc_id", "score"
    )


def score_term_at_a_time(
    posting_lists: Sequence[ScoredPostingList], n_docs: int, k: int, threshold: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top-``k`` candidate documents, including ties, with their exact scores.

    ``posting_lists`` are ordered rarest term first. ``threshold`` is the minimum competitive score,
    which ``k`` other documents have already reached.
    """
    remaining_bound = sum(entry.bound for entry in posting_lists)
    processed_bound = 0
    n_processed = 0
    accumulators = np.zeros(n_docs, np.int64)
    while remaining_bound >= threshold:
        docs, impacts, bound = posting_lists[n_processed]
        accumulators[docs] += impacts
        remaining_bound = remaining_bound - bound
        processed_bound = processed_bound + bound
        n_processed = n_processed + 1
        if processed_bound > remaining_bound:
            threshold = _kth_best_score(
                accumulators[accumulators > remaining_bound], k, threshold
            )
    candidates = np.flatnonzero(accumulators >= threshold - remaining_bound)
    scores = accumulators[candidates]
    for docs, impacts, _ in posting_lists[n_processed:] if len(candidates) else ():
        positions = docs.searchsorted(candidates)
        scores += impacts.take(positions, mode="clip") * (
            docs.take(positions, mode="clip") == candidates
        )
    in_top_k = scores >= _kth_best_score(scores, k, threshold)
    return candidates[in_top_k], scores[in_top_k]


def _kth_best_score(scores: np.ndarray, k: int, lower_bound: int) -> int:
    return (
        max(lower_bound, int(np.partition(scores, -k)[-k]))
        if len(scores) >= k
        else lower_bound
    )


def _select_query_postings(
    index: LexicalIndex, queries_df: DataFrame, n_blocks: int
) -> DataFrame:
    """Select the index rows for each query ``block``, adding ``df``, ``weight`` and ``askers``.

    ``askers`` lists the block's queries that contain the term, each with its term frequency.
    """
    query_terms_df = queries_df.select(
        "query", F.explode(extract_terms(F.col("text"))).alias("term")
    )
    block_terms_df = scratch.save(
        query_terms_df.groupBy("query", "term")
        .count()
        .groupBy(F.pmod(F.xxhash64("query"), F.lit(n_blocks)).alias("block"), "term")
        .agg(F.collect_list(F.struct("query", "count")).alias("askers"))
    )
    index_df = index.postings.drop("n_occurrences")
    postings_df = lookup(
        index_df, block_terms_df.select("term").distinct(), ["term"], "semi"
    )
    doc_freqs_df = postings_df.groupBy("term").agg(F.sum("n_docs").alias("df"))
    weight = F.floor(
        1000 * F.ln(float(2 * index.n_documents + 2) / (2 * F.col("df") + 1))
    )
    weighted_df = (
        block_terms_df.join(doc_freqs_df, "term")
        .withColumn("weight", weight)
        .filter("weight > 0")
    )
    weighted_table = scratch.measure(weighted_df)
    if weighted_table.small:
        joined_df = postings_df.join(F.broadcast(weighted_table.rows), "term")
    else:
        joined_df = tiled_join(postings_df, weighted_table.rows, ["term"])
    # Every block needs each segment's wide metadata row, so replicate it instead of joining.
    all_blocks = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    metadata_df = index_df.filter(F.col("term") == DOCUMENTS).withColumn(
        "block", all_blocks
    )
    return joined_df.unionByName(metadata_df, allowMissingColumns=True)


def _rank_top_k(
    k: int, scoring: Bm25, n_documents: int, n_terms: int, batches: Batches
) -> Batches:
    """Yield each query's top ``k`` documents across its segments in this partition."""
    groups = iter_groups(batches, "block", "segment")
    for _, segments in groupby(groups, lambda rows: rows["block"][0]):
        top_by_query: dict[int, list[tuple[int, int]]] = {}
        for rows in segments:
            doc_ids = decode_postings(rows[:1], "docs")
            lengths = decode_postings(rows[:1], "counts")
            # Use Python integers because this product overflows 64 bits on a large corpus.
            relative_lengths = (
                lengths.astype(object) * (scoring.b_percent * n_documents) // n_terms
            )
            length_norms = scoring.k1_tenths * (
                100 - scoring.b_percent + relative_lengths.astype(np.int64)
            )
            for query, posting_lists in _iter_postings_by_query(rows[1:], length_norms):
                current_top = top_by_query.get(query, [])
                threshold = -current_top[-1][0] if len(current_top) == k else 1
                docs, scores = score_term_at_a_time(
                    posting_lists, len(doc_ids), k, threshold
                )
                candidates = zip(
                    (-scores).tolist(), doc_ids[docs].tolist(), strict=True
                )
                top_by_query[query] = sorted([*current_top, *candidates])[:k]
        results = (
            (query, doc, -neg_score)
            for query, hits in top_by_query.items()
            for neg_score, doc in hits
        )
        yield rows_to_batch(results, _SCORES)


def _iter_postings_by_query(
    rows: pa.Table, length_norms: np.ndarray
) -> Iterator[tuple[int, list[ScoredPostingList]]]:
    """Decode a segment's posting lists once, then yield each query with its lists in row order."""
    if not rows.num_rows:
        return
    docs = decode_postings(rows, "docs")
    counts = decode_postings(rows, "counts")
    sizes = rows["n_docs"].to_numpy()
    impacts = 10**9 * counts // (1000 * counts + length_norms[docs])
    impacts *= np.repeat(rows["weight"].to_numpy(), sizes)
    ends = np.cumsum(sizes)
    bounds = np.maximum.reduceat(impacts, ends - sizes)
    spans_with_bounds = zip(
        map(slice, ends - sizes, ends), bounds.tolist(), strict=True
    )
    posting_lists = [
        ScoredPostingList(docs[span], impacts[span], bound)
        for span, bound in spans_with_bounds
    ]

    def scale_postings(term: int, query_tf: int) -> ScoredPostingList:
        base = posting_lists[term]
        return (
            base
            if query_tf == 1
            else ScoredPostingList(
                base.docs, base.impacts * query_tf, base.bound * query_tf
            )
        )

    queries_by_term = rows["askers"].combine_chunks()
    queries, query_tfs = (
        field.to_numpy() for field in queries_by_term.flatten().flatten()
    )
    order = queries.argsort(kind="stable")
    queries = queries[order]
    query_tfs = query_tfs[order].tolist()
    terms = pc.list_parent_indices(queries_by_term).to_numpy()[order].tolist()
    for start, end in iter_runs(queries):
        yield int(queries[start]), list(
            map(scale_postings, terms[start:end], query_tfs[start:end])
        )
