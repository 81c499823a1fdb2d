"""Intraday session operators over 5-minute candles.

All per-day work is partitioned by ``(ticker, date)``: a group holds at most
one trading day of bars, so a hot ticker spreads over as many tasks as it
has days and no group grows with history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.clock import PREMARKET_SESSION, REGULAR_SESSION, clock_seconds, in_session
from marketframe.functions.numeric import pct_change

INTRADAY = "5min"


def session_bars(candles: DataFrame, start_time=REGULAR_SESSION[0], end_time=REGULAR_SESSION[1],
                 timeframe: str = INTRADAY) -> DataFrame:
    """5-minute bars whose time of day lies in ``[start_time, end_time]``, tagged with ``date``.

    A window with ``start_time`` after ``end_time`` keeps nothing.
    """
    return (candles
            .where(F.col("timeframe") == timeframe)
            .where(in_session(F.col("ts"), start_time, end_time))
            .select("ticker", "ts", F.to_date("ts").alias("date"),
                    "open", "high", "low", "close", "volume"))


def _day_window():
    return Window.partitionBy("ticker", "date").orderBy("ts")


def with_session_averages(bars: DataFrame, periods=(9, 20), prefix: str = "pm_ma") -> DataFrame:
    """Add a moving average of close per period that restarts every day.

    Windows count rows and accept short windows, so the first bar of a day
    averages only itself.
    """
    w = _day_window()
    close = F.col("close").cast("double")
    return bars.withColumns({f"{prefix}{n}": F.avg(close).over(w.rowsBetween(-(n - 1), 0))
                             for n in periods})


def session_moving_averages(candles: DataFrame, start_time=PREMARKET_SESSION[0],
                            end_time=PREMARKET_SESSION[1]) -> DataFrame:
    """Pre-market 9- and 20-bar averages per bar, restarting every trading day."""
    bars = session_bars(candles, start_time, end_time)
    return with_session_averages(bars).select("ticker", "ts", "date", "pm_ma9", "pm_ma20")


def with_average_changes(bars: DataFrame) -> DataFrame:
    """Add the session averages of every bar and their last two percent changes (``p0``, ``p1``)."""
    bars, w, changes = with_session_averages(bars), _day_window(), {}
    for n in (9, 20):
        ma = F.col(f"pm_ma{n}")
        prev1 = F.lag(ma, 1).over(w)
        prev2 = F.lag(ma, 2).over(w)
        changes[f"p0_{n}"] = pct_change(ma, prev1)
        changes[f"p1_{n}"] = pct_change(prev1, prev2)
    return bars.withColumns(changes)


def last_bar(time) -> Column:
    """Open, averages and changes at the greatest ``time``; rows where it is NULL don't count."""
    return F.max_by(F.struct(F.col("open").cast("double").alias("open"), "pm_ma9", "pm_ma20",
                             "p0_9", "p1_9", "p0_20", "p1_20"), time)


def _premarket_last_changes(candles: DataFrame, start_time, end_time) -> DataFrame:
    """Per ticker and day: last open, last averages and their last two percent changes.

    One window pass ordered by time computes the averages and their two
    previous values; one aggregation over the same ``(ticker, date)``
    partitioning (no extra shuffle) takes the values at the last bar.
    """
    bars = with_average_changes(session_bars(candles, start_time, end_time))
    return (bars.groupBy("ticker", "date")
            .agg(last_bar(F.col("ts")).alias("last"), F.count("*").alias("bars"))
            .select("ticker", "date", "last.*", "bars"))


def mean_change(n: int) -> Column:
    """Mean of the last two changes of the ``n``-bar average; with two bars there is one, with one bar none."""
    p0, p1 = F.col(f"p0_{n}"), F.col(f"p1_{n}")
    return F.when(p1.isNull(), p0).otherwise((p0 + p1) / 2.0)


def premarket_summary(candles: DataFrame, start_time=PREMARKET_SESSION[0],
                      end_time=PREMARKET_SESSION[1]) -> DataFrame:
    """Per ticker and day: last pre-market open, last averages, mean of their last two changes.

    With two bars the mean has one change; with one bar it is NULL.
    """
    s = _premarket_last_changes(candles, start_time, end_time)
    return s.select("ticker", "date", F.col("open").alias("last_pm_open"), "pm_ma9", "pm_ma20",
                    mean_change(9).alias("pm_ma9_slope"), mean_change(20).alias("pm_ma20_slope"),
                    "bars")


def premarket_trend(candles: DataFrame, start_time=PREMARKET_SESSION[0],
                    end_time=PREMARKET_SESSION[1]) -> DataFrame:
    """Per ticker and day: last pre-market averages and the slope of their last two changes.

    The least-squares slope of two points is their difference, so it is
    ``p0 - p1``; NULL with fewer than three bars.
    """
    s = _premarket_last_changes(candles, start_time, end_time)
    return s.select("ticker", "date", "pm_ma9", "pm_ma20",
                    (F.col("p0_9") - F.col("p1_9")).alias("pm_ma9_slope"),
                    (F.col("p0_20") - F.col("p1_20")).alias("pm_ma20_slope"),
                    "bars")


def session_bar_count(start_time, end_time, minutes: int = 5) -> int:
    """Bars a complete session window holds (both ends inclusive)."""
    return (clock_seconds(end_time) - clock_seconds(start_time)) // (minutes * 60) + 1


def session_coverage(candles: DataFrame) -> DataFrame:
    """Per ticker and trading day with a daily bar: stored 5-minute bars against a full session.

    Counts pre-market (04:00-09:29) and regular-session (09:30-16:00) bars
    and how many of each are missing, so loaders know which days to
    re-download.  One aggregation keyed by ``(ticker, date)``.
    """
    pm_full = session_bar_count(*PREMARKET_SESSION)
    reg_full = session_bar_count(*REGULAR_SESSION)
    bars = candles.where(F.col("timeframe") == INTRADAY).select(
        "ticker", F.to_date("ts").alias("date"),
        in_session(F.col("ts"), *PREMARKET_SESSION).alias("_pm"),
        in_session(F.col("ts"), *REGULAR_SESSION).alias("_reg"))
    counts = bars.groupBy("ticker", "date").agg(F.count_if("_pm").alias("premarket_bars"),
                                               F.count_if("_reg").alias("session_bars"))
    days = candles.where(F.col("timeframe") == "daily").select("ticker", F.to_date("ts").alias("date"))
    df = days.join(counts, ["ticker", "date"], "left").fillna(0, subset=["premarket_bars", "session_bars"])
    return df.select("ticker", "date", "premarket_bars", "session_bars",
                     (F.lit(pm_full) - F.col("premarket_bars")).alias("missing_premarket"),
                     (F.lit(reg_full) - F.col("session_bars")).alias("missing_session"))
