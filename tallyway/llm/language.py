"""Language identification by logistic regression on TF-IDF weights of character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyway.llm.ftrl import FtrlOptimizer, SparseRow, calibrate_temperature, softmax
from tallyway.llm.rows import (
    Batches,
    rows_to_batch,
    slice_batches,
    map_batches,
    find_run_starts,
    iter_runs,
    expand_ranges,
    unwrap_row,
    utf8,
    wrap_row,
)
from tallyway.operators.ordering import top_k
from tallyway.sources import scratch

UNDETERMINED = "und"
# Character n-grams of up to this length are hashed into 2 ** FEATURE_BITS features.
LONGEST_GRAM, FEATURE_BITS = 3, 18
# Approximate size of each chunk of examples fetched from scratch storage.
FETCH_BYTES = 32 << 20
# One in this many sampled documents is held out for score calibration.
CALIBRATION_STRIDE = 5
# Number of characters per block when counting n-grams.
TEXT_BLOCK = 1 << 20

_FEATURES = 1 << FEATURE_BITS
_MIXER = np.uint32(0x9E3779B1)
_FREQUENCIES = pa.schema([("feature", pa.int64()), ("documents", pa.int64())])
_EXAMPLES = pa.schema(
    [("turn", pa.int64()), ("features", pa.binary()), ("values", pa.binary())]
)
_PREDICTIONS = pa.schema([("lang_pred", pa.string()), ("score", pa.float64())])


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with weights stored in compressed sparse row (CSR) format.

    The nonzero weights of feature f are ``weights[starts[f] : starts[f + 1]]``, and ``labels``
    holds the language index of each weight.
    """

    languages: list[str]
    idf: np.ndarray
    starts: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    temperature: float

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single-row Parquet table."""
        columns = {name: [value] for name, value in vars(self).items()}
        columns["languages"] = pa.array([self.languages], pa.list_(pa.string()))
        spark.createDataFrame(pa.table(columns)).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a model written by ``save``."""
        languages, idf, starts, labels, weights, temperature = spark.read.parquet(
            path
        ).first()
        csr_arrays = np.int64(starts), np.int32(labels), np.float32(weights)
        return cls(languages, np.float32(idf), *csr_arrays, temperature)


def train_language_model(
    docs: DataFrame, max_examples: int = 4_000, learner: FtrlOptimizer | None = None
) -> LanguageModel:
    """Train on the rows with a non-null ``lang`` and at least one letter in ``text``.

    Document frequencies are computed over all such rows. The classifier is fitted and calibrated
    on at most ``max_examples`` distinct, untruncated texts, sampled by text hash with an equal
    quota per language. If no rows qualify, the model has no languages.

    Each language needs an example, so more languages than ``max_examples`` raises ``ValueError``.
    Examples are streamed from scratch storage. Fitting uses 8 bytes of memory per language and
    observed feature.
    """
    labelled_df = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    labelled_df = labelled_df.select(
        F.col("lang").cast("string"), utf8().alias("content")
    )
    hashed_df = labelled_df.withColumn("draw", F.xxhash64("content"))
    hash_counts_df = scratch.save(hashed_df.groupBy("lang", "draw").count())
    lang_stats = hash_counts_df.groupBy("lang").agg(
        F.count("*").alias("texts"), F.sum("count").alias("rows")
    )
    lang_stats = sorted(lang_stats.limit(max_examples + 1).collect())
    if len(lang_stats) > max_examples:
        raise ValueError(f"there are more languages than max_examples, {max_examples}")
    idf = _compute_idf(labelled_df, sum(row.rows for row in lang_stats))
    if not lang_stats:
        return LanguageModel(
            [], idf, *_to_sparse_weights(np.empty(0), np.empty((0, 0), np.float32)), 1.0
        )
    sample_keys_df = _sample_by_language(
        hash_counts_df, lang_stats, max_examples // len(lang_stats)
    )
    sample_df = hashed_df.join(
        F.broadcast(sample_keys_df), ["lang", "draw"]
    ).dropDuplicates(["turn"])
    examples_df = scratch.save(
        map_batches(sample_df, partial(_vectorize_examples, idf), _EXAMPLES)
    )
    return _fit_model(
        examples_df, [row.lang for row in lang_stats], idf, learner or FtrlOptimizer()
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full text, and its probability ``score``.

    Only the ``text`` column is used, and ties go to the first language in sorted order. Null texts
    and texts without letters get ``und`` with score 0, as do all texts if the model has no
    languages.
    """
    scored_df = wrap_row(docs, found=_prediction_column(docs.sparkSession, model))
    return unwrap_row(
        scored_df, lang_pred=F.col("found.lang_pred"), score=F.col("found.score")
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep the rows whose language is identified with a score of at least ``min_score``.

    Rows are returned unchanged. A model with no languages cannot score texts, so it only drops
    those without letters.
    """
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    scored_df = wrap_row(docs, found=_prediction_column(docs.sparkSession, model))
    return unwrap_row(
        scored_df.where(
            (F.col("found.score") > 0) & (F.col("found.score") >= min_score)
        )
    )


def count_ngrams(text: str) -> SparseRow:
    """Count the hashed n-grams of a text, lowercased and padded with a space at both ends."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    if len(code_points) <= TEXT_BLOCK:
        features = np.sort(_hash_ngrams(code_points, len(code_points)))
        run_starts = find_run_starts(features)
        return features[run_starts], np.diff(run_starts, append=len(features))
    counts = sum(
        np.bincount(_hash_ngrams(code_points[start:], TEXT_BLOCK), minlength=_FEATURES)
        for start in range(0, len(code_points), TEXT_BLOCK)
    )
    return np.flatnonzero(counts).astype(np.uint32), counts[counts > 0]


def _hash_ngrams(code_points: np.ndarray, n_positions: int) -> np.ndarray:
    """Return the feature indices of n-grams starting in the first ``n_positions`` code points."""
    hashes = np.zeros(min(n_positions, len(code_points)), np.uint32)
    features = []
    for offset in range(LONGEST_GRAM):
        shifted = code_points[offset : offset + n_positions]
        hashes = ((hashes ^ hashes >> 15)[: len(shifted)] + shifted) * _MIXER
        features.append(hashes >> 32 - FEATURE_BITS)
    return np.concatenate(features)


def _tf_idf(text: str, idf: np.ndarray) -> SparseRow:
    features, counts = count_ngrams(text)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return features, values / np.sqrt(values @ values)


def _decode_texts(contents: pa.Array) -> Iterator[str]:
    return (content.as_py().decode(errors="replace") for content in contents)


def _sample_by_language(
    hash_counts_df: DataFrame, lang_stats: list[Row], share: int
) -> DataFrame:
    """Sample up to ``share`` texts per language, interleaving the languages in ``turn`` order.

    The hashes in ``draw`` are uniformly distributed, so only the lowest ones need to be ranked.
    """
    sampling_rates = pa.table(
        {
            "lang": [row.lang for row in lang_stats],
            "label": range(len(lang_stats)),
            "chance": [(2 * share + 50) / row.texts for row in lang_stats],
        }
    )
    joined_df = hash_counts_df.join(
        F.broadcast(hash_counts_df.sparkSession.createDataFrame(sampling_rates)), "lang"
    )
    candidates_df = joined_df.where(F.col("draw") / 2.0**64 + 0.5 <= F.col("chance"))
    ranked_df = top_k(candidates_df, ["lang"], ["draw"], share)
    return ranked_df.selectExpr(
        "lang", "draw", f"bigint(pos) * {len(lang_stats)} + label as turn"
    )


def _compute_idf(labelled_df: DataFrame, documents: int) -> np.ndarray:
    """Compute smoothed IDF. Tasks pre-aggregate, so each shuffles at most one row per feature."""
    partial_counts_df = map_batches(
        labelled_df.select("content"), _count_document_frequencies, _FREQUENCIES
    )
    features, counts = (
        partial_counts_df.groupBy("feature").sum("documents").toArrow().columns
    )
    frequencies = np.zeros(_FEATURES)
    frequencies[features.to_numpy()] = counts.to_numpy()
    return np.float32(1 + np.log((1 + documents) / (1 + frequencies)))


def _count_document_frequencies(batches: Batches) -> Batches:
    counts = np.zeros(_FEATURES, np.int64)
    for batch in batches:
        for text in _decode_texts(batch["content"]):
            counts[count_ngrams(text)[0]] += 1
    yield pa.record_batch(
        [np.flatnonzero(counts), counts[counts > 0]], schema=_FREQUENCIES
    )


def _vectorize_examples(idf: np.ndarray, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "content", TEXT_BLOCK):
        vectors = [_tf_idf(text, idf) for text in _decode_texts(batch["content"])]
        serialized = (
            [array.tobytes() for array in arrays]
            for arrays in zip(*vectors, strict=True)
        )
        yield pa.record_batch([batch["turn"], *serialized], schema=_EXAMPLES)


class _StoredExamples:
    """Streams examples in ``turn`` order, holding about ``FETCH_BYTES`` in memory at a time.

    ``column`` maps each feature index to its column index in the yielded sparse rows.
    """

    def __init__(self, examples_df: DataFrame, feature_to_column: np.ndarray):
        index = (
            examples_df.selectExpr("turn", "2L * length(values)")
            .toArrow()
            .sort_by("turn")
        )
        self.turns, sizes = (field.to_numpy() for field in index.columns)
        self.column = feature_to_column
        self._chunks = list(iter_runs(np.cumsum(sizes) // FETCH_BYTES))

        @lru_cache(maxsize=1)
        def fetch_chunk(start: int, end: int) -> pa.Table:
            in_chunk = F.col("turn").between(
                int(self.turns[start]), int(self.turns[end - 1])
            )
            return examples_df.where(in_chunk).toArrow().sort_by("turn")

        self._fetch = fetch_chunk

    def __iter__(self) -> Iterator[SparseRow]:
        for chunk in self._chunks:
            for _, features, values in zip(*self._fetch(*chunk).columns, strict=True):
                feature_ids = np.frombuffer(features.as_buffer(), np.uint32)
                yield self.column[feature_ids], np.frombuffer(
                    values.as_buffer(), np.float32
                )


def _fit_model(
    examples_df: DataFrame,
    languages: list[str],
    idf: np.ndarray,
    learner: FtrlOptimizer,
) -> LanguageModel:
    n_languages = len(languages)
    is_holdout = F.expr(f"turn div {n_languages} % {CALIBRATION_STRIDE} = 0")
    train_set = _StoredExamples(examples_df.where(~is_holdout), np.arange(_FEATURES))
    is_seen = np.zeros(_FEATURES, bool)
    for features, _ in train_set:
        is_seen[features] = True
    # Features absent from the training set all map to the last column, whose weights stay zero.
    seen_features = np.flatnonzero(is_seen)
    train_set.column = np.where(is_seen, np.cumsum(is_seen) - 1, len(seen_features))
    weights = learner.fit(
        train_set, train_set.turns % n_languages, (len(seen_features) + 1, n_languages)
    )
    holdout_set = _StoredExamples(examples_df.where(is_holdout), train_set.column)
    logits = np.reshape(
        [values @ weights[columns] for columns, values in holdout_set],
        (-1, n_languages),
    )
    temperature = calibrate_temperature(logits, holdout_set.turns % n_languages)
    return LanguageModel(
        languages, idf, *_to_sparse_weights(seen_features, weights), temperature
    )


def _to_sparse_weights(
    features: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    rows, labels = np.nonzero(weights)
    starts = features[rows].searchsorted(np.arange(_FEATURES + 1))
    return starts, np.int32(labels), weights[rows, labels]


def _prediction_column(spark: SparkSession, model: LanguageModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(vars(model))

    @F.arrow_udf(from_arrow_schema(_PREDICTIONS))
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classify = partial(_classify, LanguageModel(**broadcast_model.value))
        for contents in batches:
            yield rows_to_batch(
                map(classify, _decode_texts(contents)), _PREDICTIONS
            ).to_struct_array()

    # Mark the UDF nondeterministic, or Spark would evaluate it again for a filter on its result.
    return predict.asNondeterministic()(utf8())


def _classify(model: LanguageModel, text: str) -> tuple[str, float]:
    if not model.languages or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0
    features, values = _tf_idf(text, model.idf)
    starts = model.starts.take(features)
    counts = model.starts[1:].take(features) - starts
    weight_indices = expand_ranges(starts, counts)
    products = np.repeat(values, counts) * model.weights.take(weight_indices)
    logits = np.bincount(
        model.labels.take(weight_indices), products, len(model.languages)
    )
    probabilities = softmax(logits / model.temperature)
    return model.languages[probabilities.argmax()], float(probabilities.max())
