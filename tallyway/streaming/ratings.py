"""Streaming jobs over raw rating lines and the typed rating log."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyway.functions.times import to_microseconds, time_bucket, utc_date
from tallyway.operators.merging import latest_by, sum_by
from tallyway.operators.pair_stats import pair_total_changes
from tallyway.operators.pair_sums import add_up
from tallyway.operators.ratings import current_ratings, drop_null_ids
from tallyway.operators.sittings import find_new_close_pairs, sessionize
from tallyway.operators.skew import lookup
from tallyway.sources import records, scratch
from tallyway.streaming.base import StreamJob

_RATING_KEY_COLUMNS = ["user_id", "item_id"]
_SESSION_COLUMNS = ["user_id", "first_at", "last_at", "n_ratings", "n_items"]


def _drop_redeliveries(batch_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Drop rows whose ``rating_id`` already appears in ``history_df``."""
    return scratch.save(batch_df.join(history_df, "rating_id", "anti"))


class LastRatings(StreamJob):
    """Maintain the latest rating per user and movie from ``(line_id, file_name, line)`` rows.

    Rejected lines are written to the ``quarantine`` table.
    """

    table = "ratings"
    schema = (
        "user_id string, item_id string, rating int, line_id bigint, n_lines bigint"
    )
    merges = {
        "ratings": latest_by(_RATING_KEY_COLUMNS, ["line_id"], summed=["n_lines"])
    }

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return records.parse_ratings(stream_df)

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        valid_df = records.get_accepted_rows(batch_df).selectExpr(
            *_RATING_KEY_COLUMNS, "rating", "line_id", "1L as n_lines"
        )
        tables = {
            "ratings": self.merges["ratings"](valid_df),
            "quarantine": records.get_rejected_rows(batch_df),
        }
        self.store.commit(batch_id, add=tables)


class MovieWindows(StreamJob):
    """Maintain each movie's rating count and mean over windows of UTC days that slide daily.

    Ratings received more than ``allowed_delay`` after their event time go to the ``late`` table.
    Lateness depends only on the row, not on file arrival order. Redeliveries are deduplicated
    against the ``seen`` table, reading only the ID ranges that each batch covers.
    """

    window_days = 7
    allowed_delay = timedelta(hours=24)
    table = "windows"
    schema = "window_start date, item_id string, n_ratings bigint, total bigint"
    merges = {"windows": sum_by("window_start", "item_id")}
    orders = {"seen": "rating_id"}

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.dropna(subset=["item_id", "rating", "rated_at"])

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        batch_df = self.keep(batch_df.distinct())
        new_df = _drop_redeliveries(
            batch_df, self.store.read_near("seen", batch_df, "rating_id bigint")
        )
        is_late = F.unix_micros("received_at") - F.unix_micros(
            "rated_at"
        ) > to_microseconds(self.allowed_delay)
        windows_df = (
            new_df.filter(~is_late)
            .groupBy("item_id", utc_date(F.col("rated_at")).alias("day"))
            .agg(F.count("*").alias("n_ratings"), F.sum("rating").alias("total"))
            .selectExpr("*", f"explode(sequence(0, {self.window_days - 1})) as age")
            .selectExpr(
                "date_sub(day, age) as window_start", "item_id", "n_ratings", "total"
            )
        )
        tables = {
            "windows": self.merges["windows"](windows_df),
            "late": new_df.filter(is_late),
            "seen": new_df.select("rating_id"),
        }
        self.store.commit(batch_id, add=tables)

    def result(self) -> DataFrame:
        return (
            super()
            .result()
            .selectExpr(
                "window_start",
                "item_id",
                "n_ratings",
                "total / n_ratings as mean_rating",
            )
        )


class CoRatingTotals(StreamJob):
    """Maintain sums of the current ratings for every co-rated movie pair.

    An updated rating replaces the previous one in all its pairs. Redeliveries and late-arriving
    older ratings are ignored.
    """

    table = "pairs"
    schema = "item_a string, item_b string, n_entries bigint, sum_a bigint, sum_b bigint, sum_ab bigint"
    merges = {"ratings": current_ratings, "pairs": sum_by("item_a", "item_b")}
    orders = {"ratings": "xxhash64(user_id)"}

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        incoming_df = self.keep(current_ratings(batch_df))
        users_df = incoming_df.select("user_id").distinct()
        stored_df = self.store.read_near("ratings", incoming_df, incoming_df.schema)
        existing_df = scratch.save(
            current_ratings(lookup(stored_df, users_df, ["user_id"], "semi"))
        )
        previous_df = existing_df.selectExpr(
            *_RATING_KEY_COLUMNS, "rating as old_rating", "rating_id as old_id"
        )
        joined_df = incoming_df.join(previous_df, _RATING_KEY_COLUMNS, "left")
        upserts_df = scratch.save(
            joined_df.filter("old_id is null or old_id < rating_id")
        )
        totals_df = existing_df.selectExpr(
            *_RATING_KEY_COLUMNS, "1L as n", "bigint(rating) as total"
        )
        deltas_df = upserts_df.selectExpr(
            *_RATING_KEY_COLUMNS,
            "if(old_id is null, 1L, 0L) as n",
            "bigint(rating) - coalesce(old_rating, 0) as total",
        )
        pair_deltas_df = pair_total_changes(totals_df, deltas_df)
        self.store.commit(
            batch_id,
            add={
                "ratings": upserts_df.select(*incoming_df.columns),
                "pairs": pair_deltas_df,
            },
        )

    def result(self) -> DataFrame:
        deltas_df = self.store.read_unmerged(self.table, empty=self.schema)
        return add_up(deltas_df).withColumnRenamed("n_entries", "n_raters")


def _get_current_sessions(rows: DataFrame) -> DataFrame:
    return sum_by(*_SESSION_COLUMNS)(rows).filter("sign != 0")


def _longest(rows: DataFrame) -> DataFrame:
    return rows.agg(F.max("duration").alias("duration"))


class SessionBaskets(StreamJob):
    """Sessionize each user's ratings, splitting on inactivity longer than ``gap``.

    A late rating can extend or merge sessions, so sessions near a user's new ratings are retracted
    (rows with ``sign`` -1) and recomputed from their existing and new ratings. Sessions and ratings
    are stored in time order, and the maximum duration in the ``longest`` table bounds lookups.
    """

    gap = timedelta(minutes=30)
    table = "sessions"
    schema = (
        "user_id string, first_at timestamp, last_at timestamp, n_ratings bigint, n_items bigint,"
        " sign bigint"
    )
    merges = {"sessions": _get_current_sessions, "longest": _longest}
    orders = {"sessions": "unix_micros(last_at)", "ratings": "unix_micros(rated_at)"}

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("rating_id", *_RATING_KEY_COLUMNS, "rated_at").dropna()

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        batch_df = self.keep(batch_df)
        affected_sessions_df = scratch.save(self._sessions_beside(batch_df))
        history_df = scratch.save(
            self._ratings_of(affected_sessions_df, batch_df.schema)
        )
        new_df = scratch.save(batch_df.join(history_df, "rating_id", "anti").distinct())
        recomputed_df = sessionize(history_df.unionByName(new_df), self.gap).selectExpr(
            "*", "1L as sign"
        )
        deltas_df = scratch.save(
            recomputed_df.unionByName(
                affected_sessions_df.selectExpr("*", "-1L as sign")
            )
        )
        durations_df = deltas_df.selectExpr(
            "unix_micros(last_at) - unix_micros(first_at) as duration"
        )
        tables = {
            "ratings": new_df,
            "sessions": deltas_df,
            "longest": _longest(durations_df),
        }
        self.store.commit(batch_id, add=tables)

    def result(self) -> DataFrame:
        return super().result().drop("sign")

    def _sessions_beside(self, batch_df: DataFrame) -> DataFrame:
        """Return the sessions that overlap a new rating's time bucket or an adjacent bucket."""
        max_duration_df = self.store.read("longest", empty="duration bigint").agg(
            F.max("duration")
        )
        margin = 2 * to_microseconds(self.gap)
        max_duration = max_duration_df.first()[0]
        if max_duration is None:
            return self.result()
        times_df = batch_df.selectExpr("rated_at as last_at")
        stored_df = self.store.read_near(
            "sessions", times_df, self.schema, margin, margin + max_duration
        )
        # Encode each user's time buckets as bitmasks to match 64 at a time.
        bitmasks_df = (
            batch_df.withColumn("slot", time_bucket(F.col("rated_at"), self.gap))
            .groupBy("user_id", F.expr("shiftright(slot, 6) as period"))
            .agg(F.expr("bit_or(shiftleft(1L, int(slot & 63))) as slots"))
        )
        first_bucket, last_bucket = (
            time_bucket(F.col(column), self.gap) for column in ("first_at", "last_at")
        )
        periods_df = stored_df.withColumns(
            {"low": first_bucket - 1, "high": last_bucket + 1}
        ).withColumn(
            "period",
            F.expr("explode(sequence(shiftright(low, 6), shiftright(high, 6)))"),
        )
        low_mask = "shiftleft(-1L, int(greatest(low - 64 * period, 0)))"
        high_mask = "shiftrightunsigned(-1L, int(greatest(64 * period + 63 - high, 0)))"
        joined_df = periods_df.join(bitmasks_df, ["user_id", "period"])
        # A session and its retraction match the same number of times, so they still cancel out.
        matched_df = joined_df.filter(
            f"(slots & {low_mask} & {high_mask}) != 0"
        ).select(*stored_df.columns)
        return _get_current_sessions(matched_df).drop("sign")

    def _ratings_of(self, sessions_df: DataFrame, schema: StructType) -> DataFrame:
        """Return the stored ratings that belong to the given sessions.

        A user's ratings in one time bucket share a session, so user and bucket suffice as join keys.
        """
        buckets_df = self._each_slot(sessions_df).select("user_id", "slot")
        gap_micros = to_microseconds(self.gap)
        times_df = buckets_df.selectExpr(
            f"timestamp_micros(slot * {gap_micros}) as rated_at"
        )
        stored_df = self.store.read_near(
            "ratings", times_df, schema, before=gap_micros, after=gap_micros
        )
        bucketed_df = stored_df.withColumn(
            "slot", time_bucket(F.col("rated_at"), self.gap)
        )
        return lookup(bucketed_df, buckets_df, buckets_df.columns, "semi").select(
            *stored_df.columns
        )

    def _each_slot(self, rows: DataFrame) -> DataFrame:
        first_bucket, last_bucket = (
            time_bucket(F.col(column), self.gap) for column in ("first_at", "last_at")
        )
        return rows.withColumn("slot", F.explode(F.sequence(first_bucket, last_bucket)))


class ClosePairs(StreamJob):
    """Pair each user's ratings of different movies received within ``limit`` of each other."""

    limit = timedelta(hours=1)
    table = "pairs"
    schema = (
        "rating_id_a bigint, rating_id_b bigint, user_id string, item_a string, item_b string,"
        " rating_a int, rating_b int"
    )
    orders = {"ratings": "unix_micros(received_at)"}

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return drop_null_ids(stream_df).select(
            "rating_id", *_RATING_KEY_COLUMNS, "rating", "received_at"
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        batch_df = self.keep(batch_df.distinct())
        limit_micros = to_microseconds(self.limit)
        history_df = self.store.read_near(
            "ratings",
            batch_df,
            batch_df.schema,
            before=limit_micros,
            after=limit_micros,
        )
        new_df = _drop_redeliveries(batch_df, history_df)
        pairs_df = find_new_close_pairs(history_df, new_df, self.limit)
        self.store.commit(batch_id, add={"ratings": new_df, "pairs": pairs_df})
