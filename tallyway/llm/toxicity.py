"""Toxicity scoring based on fuzzy lexicon matching and the context of each match.

Every word is looked up in the lexicon's trie with its Levenshtein automaton. The context window
classifies each match as quoted, reported, addressed or plain, which splits its weight between abuse
and mention. A logistic regression maps the aggregated features of a document to a probability.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyway.llm.lexicon import (
    WORD_COUNTS_SCHEMA,
    Lexicon,
    LexiconMatcher,
    learn_lexicon,
)
from tallyway.llm.rows import (
    Batches,
    slice_batches,
    map_batches,
    unwrap_row,
    utf8,
    wrap_row,
)
from tallyway.llm.word_contexts import USAGE_WEIGHTS, WINDOW_WORDS, TokenizedTexts
from tallyway.operators.skew import lookup
from tallyway.sources import files, scratch

# Bytes of text to tokenize at a time.
SLICE_BYTES = 2 << 20
# Document features and their prior coefficients, which training updates from the labels.
FEATURES = {
    "constant": -3.0,
    "abuse": 1.5,
    "abuse_per_100_words": 0.0,
    "worst_window": 1.0,
    "worst_word": 0.0,
    "mention": 0.0,
}

_USE_WEIGHTS = np.array(list(USAGE_WEIGHTS.values()))
_LABELLED_SCHEMA = pa.schema(
    [("content", pa.binary()), ("toxic", pa.bool_()), ("family", pa.int64())]
)
_OCCURRENCES_SCHEMA = pa.schema([("document", pa.int64()), ("word", pa.string())])
_EXAMPLES_SCHEMA = pa.schema(
    [
        ("draw", pa.int64()),
        *((name, pa.float64()) for name in ("toxic", "clean", *FEATURES)),
    ]
)
_MATCH_TYPE = pa.struct(
    [
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("term", pa.string()),
        ("edits", pa.int64()),
        ("use", pa.string()),
        ("abuse", pa.float64()),
    ]
)
_PREDICTIONS_SCHEMA = pa.schema(
    [("score", pa.float64()), ("matches", pa.list_(_MATCH_TYPE))]
)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and one logistic regression coefficient per entry in ``FEATURES``."""

    lexicon: Lexicon
    coefficients: list[float]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a JSON file."""
        files.write_note(spark, path, json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load a model written by ``save``."""
        fields = json.loads(files.read_metadata_file(spark, path))
        return cls(Lexicon(**fields["lexicon"]), fields["coefficients"])


class _LexiconMatches(NamedTuple):
    word: np.ndarray
    term: np.ndarray
    edits: np.ndarray
    use: np.ndarray
    weight: np.ndarray


def train_toxicity_model(
    docs: DataFrame,
    seed_terms: Sequence[str] = (),
    max_terms: int = 20_000,
    max_examples: int = 50_000,
) -> ToxicityModel:
    """Train a model on ``text`` and the label ``toxic`` (0 is clean), ignoring unlabelled rows.

    The lexicon is built from word counts over all labelled rows, and contains the ``seed_terms``
    plus up to ``max_terms`` learned terms. Duplicates and most near-duplicates share the weight of
    one document, so that a widely copied post doesn't make all its words look toxic. The
    coefficients are fitted on a hash-based sample of at most ``max_examples`` full texts, using
    leave-one-out lexicon counts. Without labels the model has only the seed terms and the prior
    coefficients. A seed term that ends in a hyphen is a stem and matches its inflected forms.
    """
    labels = docs.select(
        utf8().alias("content"), F.col("toxic").cast("boolean")
    ).dropna()
    labelled = scratch.measure(map_batches(labels, _with_families, _LABELLED_SCHEMA))
    duplicate_counts = labelled.rows.groupBy("family").count().where("count > 1")
    doc_weight = 1 / F.coalesce("count", F.lit(1))
    weighted = lookup(labelled.rows, duplicate_counts, ["family"], "left").select(
        "content",
        F.when(F.col("toxic"), doc_weight).otherwise(0.0).alias("toxic"),
        F.when(F.col("toxic"), 0.0).otherwise(doc_weight).alias("clean"),
    )
    counts = (
        map_batches(weighted, _count_words, WORD_COUNTS_SCHEMA)
        .groupBy("word")
        .sum("toxic", "clean")
    )
    toxic_docs = labelled.rows.where("toxic").withColumn(
        "digest", F.xxhash64("content")
    )
    occurrences = map_batches(
        toxic_docs.dropDuplicates(["digest"]), _extract_occurrences, _OCCURRENCES_SCHEMA
    )
    lexicon = learn_lexicon(
        counts.toDF(*WORD_COUNTS_SCHEMA.names), occurrences, seed_terms, max_terms
    )

    sample_key = F.pmod(F.xxhash64("content"), F.lit(max(labelled.count, 1)))
    sample = weighted.withColumn("draw", sample_key).where(F.col("draw") < max_examples)
    lexicon_bc = docs.sparkSession.sparkContext.broadcast(vars(lexicon))
    examples = map_batches(
        sample, partial(_build_examples, lexicon_bc), _EXAMPLES_SCHEMA
    )
    training_set = (
        examples.orderBy(*_EXAMPLES_SCHEMA.names)
        .limit(max_examples)
        .drop("draw")
        .toArrow()
    )
    toxic, clean, *features = (column.to_numpy() for column in training_set.columns)
    return ToxicityModel(
        lexicon,
        _fit_logistic_regression(np.column_stack(features), toxic, clean).tolist(),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (the probability that the whole text is toxic), ``predicted`` and ``matches``.

    ``predicted`` is 1 if the score is at least 0.5. ``matches`` lists the matched words, each with
    its half-open character range ``start`` to ``end``, lexicon ``term``, edit distance ``edits``,
    usage type ``use`` and ``abuse`` weight. All texts without a match, including null and empty
    ones, get the same score. Each row is scored independently, using only its text.
    """
    scored = wrap_row(docs, found=_prediction_column(docs.sparkSession, model))
    score = F.col("found.score")
    predicted = (score >= 0.5).cast("int")
    return unwrap_row(
        scored, score=score, predicted=predicted, matches=F.col("found.matches")
    )


def _tokenize_batches(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, TokenizedTexts]]:
    for batch in slice_batches(batches, "content", SLICE_BYTES):
        yield batch, TokenizedTexts(
            [text.decode(errors="replace") for text in batch["content"].to_pylist()]
        )


def _with_families(batches: Batches) -> Batches:
    for batch, tokens in _tokenize_batches(batches):
        yield pa.record_batch(
            [*batch.columns, tokens.families()], schema=_LABELLED_SCHEMA
        )


def _count_words(batches: Batches) -> Batches:
    for batch, tokens in _tokenize_batches(batches):
        text_indices, codes = tokens.distinct()
        sums = (
            np.bincount(codes, batch[name].to_numpy()[text_indices])
            for name in ("toxic", "clean")
        )
        yield pa.record_batch([tokens.vocabulary, *sums], schema=WORD_COUNTS_SCHEMA)


def _extract_occurrences(batches: Batches) -> Batches:
    for batch, tokens in _tokenize_batches(batches):
        text_indices, codes = tokens.distinct()
        words = pa.array(tokens.vocabulary, pa.string()).take(codes)
        yield pa.record_batch(
            [batch["family"].take(text_indices), words], schema=_OCCURRENCES_SCHEMA
        )


def _build_examples(lexicon: Broadcast, batches: Batches) -> Batches:
    matcher = LexiconMatcher(Lexicon(**lexicon.value))
    for batch, tokens in _tokenize_batches(batches):
        label_weights = np.array([batch["toxic"], batch["clean"]])
        features = _extract_features(
            tokens, _find_matches(tokens, matcher, label_weights)
        )
        yield pa.record_batch(
            [batch["draw"], *label_weights, *features], schema=_EXAMPLES_SCHEMA
        )


def _find_matches(
    tokens: TokenizedTexts, matcher: LexiconMatcher, label_weights: np.ndarray
) -> _LexiconMatches:
    """Match the tokens against the lexicon, with leave-one-out weights.

    ``label_weights`` holds each text's contribution to the lexicon's toxic and clean counts.
    """
    terms, edits = matcher.find(tokens.vocabulary)
    matched = np.flatnonzero((terms >= 0)[tokens.codes])
    text_indices = tokens.text_of(matched)
    codes = tokens.codes[matched]
    terms, edits = terms[codes], edits[codes]
    held_out = label_weights[:, text_indices] * _count_distinct_by_key(
        codes, text_indices, terms, edits
    )
    return _LexiconMatches(
        matched,
        terms,
        edits,
        tokens.uses(matched),
        matcher.weights(terms, edits, without=held_out),
    )


def _count_distinct_by_key(values: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Return, for each row, the number of distinct values among the rows with the same keys."""
    groups = np.unique(np.column_stack(keys), axis=0, return_inverse=True)[1].ravel()
    return np.bincount(np.unique(groups << 32 | values) >> 32)[groups]


def _extract_features(tokens: TokenizedTexts, matches: _LexiconMatches) -> np.ndarray:
    """Return a matrix with one row per entry in ``FEATURES`` and one column per text."""
    text_indices = tokens.text_of(matches.word)
    word_counts = np.diff(tokens.firsts)

    def aggregate_by_text(agg_func: np.ufunc, values: np.ndarray) -> np.ndarray:
        result = np.zeros(len(word_counts))
        agg_func.at(result, text_indices, values)
        return result

    abuse = matches.weight * _USE_WEIGHTS[matches.use]
    prefix_sums = np.append(0, np.cumsum(abuse))
    window_ends = np.minimum(
        matches.word + WINDOW_WORDS, tokens.firsts[text_indices + 1]
    )
    window_sums = (
        prefix_sums[np.searchsorted(matches.word, window_ends)] - prefix_sums[:-1]
    )
    aggregates = [
        aggregate_by_text(np.add, abuse),
        aggregate_by_text(np.add, abuse) * 100 / (word_counts + 100),
        aggregate_by_text(np.maximum, window_sums),
        aggregate_by_text(np.maximum, abuse),
        aggregate_by_text(np.add, (matches.weight - abuse).clip(min=0)),
    ]
    return np.array([np.ones(len(word_counts)), *np.log1p(aggregates)])


def _fit_logistic_regression(
    features: np.ndarray, toxic: np.ndarray, clean: np.ndarray
) -> np.ndarray:
    """Fit by damped Newton's method, with a unit-variance normal prior centred on ``FEATURES``."""
    prior_mean = np.array(list(FEATURES.values()))

    def loss(candidate: np.ndarray) -> float:
        logits = features @ candidate
        log_loss = toxic @ np.logaddexp(0, -logits) + clean @ np.logaddexp(0, logits)
        return log_loss + np.sum((candidate - prior_mean) ** 2) / 2

    coefficients, step = prior_mean, np.inf
    while np.max(np.abs(step)) > 1e-7:
        probs = _sigmoid(features @ coefficients)
        gradient = (
            features.T @ (probs * (toxic + clean) - toxic) + coefficients - prior_mean
        )
        hessian = (features.T * ((toxic + clean) * probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + np.eye(len(prior_mean)), gradient)
        while loss(coefficients - step) > loss(coefficients):
            step /= 2
        coefficients = coefficients - step
    return coefficients


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _prediction_column(spark: SparkSession, model: ToxicityModel) -> Column:
    lexicon_bc = spark.sparkContext.broadcast(vars(model.lexicon))
    coefficients = model.coefficients

    @F.arrow_udf(from_arrow_schema(_PREDICTIONS_SCHEMA))
    def predict(contents: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexicon = Lexicon(**lexicon_bc.value)
        matcher = LexiconMatcher(lexicon)
        terms = pa.array(lexicon.terms, "string")
        usages = pa.array(USAGE_WEIGHTS)
        for batch, tokens in _tokenize_batches(
            pa.record_batch({"content": chunk}) for chunk in contents
        ):
            matches = _find_matches(tokens, matcher, np.zeros((2, batch.num_rows)))
            match_details = (
                terms.take(matches.term),
                matches.edits,
                usages.take(matches.use),
            )
            fields = (
                *tokens.extents(matches.word),
                *match_details,
                matches.weight * _USE_WEIGHTS[matches.use],
            )
            match_lists = pa.ListArray.from_arrays(
                np.searchsorted(matches.word, tokens.firsts),
                pa.StructArray.from_arrays(fields, fields=list(_MATCH_TYPE)),
            )
            scores = _sigmoid(coefficients @ _extract_features(tokens, matches))
            yield pa.record_batch(
                [scores, match_lists], schema=_PREDICTIONS_SCHEMA
            ).to_struct_array()

    # Mark the UDF nondeterministic so Spark doesn't evaluate it again for a filter on the result.
    return predict.asNondeterministic()(utf8())
