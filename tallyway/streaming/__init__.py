"""Structured Streaming jobs that incrementally update tables as input files arrive."""

from tallyway.streaming.base import StreamJob, watch_parquet, watch_text
from tallyway.streaming.ratings import (
    ClosePairs,
    CoRatingTotals,
    LastRatings,
    MovieWindows,
    SessionBaskets,
)
from tallyway.streaming.reconcile import OpenDifferences
from tallyway.streaming.routes import RouteCosts
from tallyway.streaming.text import DailyWordCounts, WordCounts

__all__ = [
    "ClosePairs",
    "CoRatingTotals",
    "DailyWordCounts",
    "LastRatings",
    "MovieWindows",
    "OpenDifferences",
    "RouteCosts",
    "SessionBaskets",
    "StreamJob",
    "WordCounts",
    "watch_parquet",
    "watch_text",
]
