"""Streaming word count jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.functions.times import utc_date
from tallyway.operators import words
from tallyway.operators.merging import sum_by
from tallyway.streaming.base import StreamJob


class WordCounts(StreamJob):
    """Maintain ``(word, cnt)`` totals over a stream of ``line`` values.

    Counts are additive, so each batch writes only its partial counts and the vocabulary is never
    held in streaming state.
    """

    table = "counts"
    schema = "word string, cnt bigint"
    merges = {"counts": sum_by("word")}

    def apply(self, batch: DataFrame, batch_id: str) -> None:
        self.store.commit(batch_id, add={"counts": words.count_tokens(batch)})


class DailyWordCounts(StreamJob):
    """Count occurrences and lines per UTC date and word from ``(line_id, written_at, line)`` rows.

    Late-arriving lines update the counts for their event date.
    """

    table = "counts"
    schema = "written_on date, word string, cnt bigint, n_lines bigint"
    merges = {"counts": sum_by("written_on", "word")}

    def prepare(self, stream: DataFrame) -> DataFrame:
        valid_df = stream.filter("written_at is not null")
        return valid_df.withColumn("written_on", utc_date(F.col("written_at")))

    def apply(self, batch: DataFrame, batch_id: str) -> None:
        words_df = words.explode_words(batch, "written_on", "line_id")
        counts_df = words.count_with_document_frequency(
            words_df, "written_on", "line_id", "n_lines"
        )
        self.store.commit(batch_id, add={"counts": counts_df})
