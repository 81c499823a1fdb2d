"""Candle scans, roll-ups, recent-bar views and macro context."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.clock import canonical_timeframe, in_session, wall_clock
from marketframe.operators.indicators import series_window, sma_strict_col
from marketframe.sources.schemas import CANDLE_COLUMNS

MACRO_TICKERS = ("VIX", "US10Y")


def read_candles(candles: DataFrame, timeframe: str, tickers=None, start=None, end=None) -> DataFrame:
    """Candles of one timeframe for the listed tickers within ``[start, end]``.

    Filters are on raw columns, so they reach the Parquet scan.  An unknown
    timeframe raises instead of returning nothing.
    """
    tf = canonical_timeframe(timeframe)
    df = candles.where(F.col("timeframe") == tf)
    if tickers is not None:
        df = df.where(F.col("ticker").isin(list(tickers)))
    if start is not None:
        df = df.where(F.col("ts") >= wall_clock(start))
    if end is not None:
        df = df.where(F.col("ts") <= wall_clock(end))
    return df.select(*CANDLE_COLUMNS)


def _bucket(ts, target: str):
    if target == "30min":
        hour = F.date_trunc("hour", ts)
        return F.when(F.minute(ts) >= 30, hour + F.expr("INTERVAL 30 MINUTES")).otherwise(hour)
    if target == "hourly":
        return F.date_trunc("hour", ts)
    if target == "daily":
        return F.date_trunc("day", ts)
    raise ValueError(f"cannot resample 5-minute bars to {target!r}")


def resample_candles(candles: DataFrame, target: str, start_time=None, end_time=None,
                     source: str = "5min") -> DataFrame:
    """Roll 5-minute candles up to 30-minute, hourly or daily candles.

    First open, highest high, lowest low, last close and summed volume per
    ticker and bucket, stamped at the bucket start.  Partial aggregation
    runs before the shuffle.
    """
    target = canonical_timeframe(target)
    df = candles.where(F.col("timeframe") == source)
    if start_time is not None or end_time is not None:
        df = df.where(in_session(F.col("ts"), start_time or "00:00:00", end_time or "23:59:59"))
    bucket = _bucket(F.col("ts"), target).cast("timestamp_ntz")
    return (df.groupBy("ticker", bucket.alias("ts"))
            .agg(F.min_by("open", "ts").alias("open"), F.max("high").alias("high"),
                 F.min("low").alias("low"), F.max_by("close", "ts").alias("close"),
                 F.sum("volume").alias("volume"))
            .select("ticker", F.lit(target).alias("timeframe"), "ts", "open", "high", "low",
                    "close", "volume"))


def available_periods(candles: DataFrame, level: str = "month") -> DataFrame:
    """Years, months or days holding data, with their bar counts, per ticker and timeframe."""
    units = {"year": "year", "month": "month", "day": "day"}
    if level not in units:
        raise ValueError(f"level must be one of {sorted(units)}")
    period = F.to_date(F.date_trunc(units[level], "ts"))
    return (candles.groupBy("ticker", "timeframe", period.alias("period"))
            .agg(F.count("*").alias("bars")))


def latest_bars(candles: DataFrame, timeframe: str = "5min", as_of: dt.datetime | None = None, days: int = 4,
                limit: int = 1000) -> DataFrame:
    """The newest ``limit`` bars per ticker in ``[as_of - days, as_of]``, numbered oldest first.

    Without ``as_of`` each ticker's window ends at its own latest bar, so
    every ticker appears. The rank filter plans as a per-partition group
    limit before the shuffle.
    """
    df = candles.where(F.col("timeframe") == canonical_timeframe(timeframe))
    if as_of is not None:
        df = df.where((F.col("ts") >= wall_clock(as_of - dt.timedelta(days=days))) & (F.col("ts") <= wall_clock(as_of)))
    newest = Window.partitionBy("ticker").orderBy(F.col("ts").desc())
    kept = df.withColumn("_rn", F.row_number().over(newest)).where(F.col("_rn") <= limit)
    if as_of is None:
        kept = (kept.withColumn("_latest", F.max("ts").over(Window.partitionBy("ticker")))
                .where(F.col("ts") >= F.col("_latest") - F.make_dt_interval(F.lit(days))))
    oldest = Window.partitionBy("ticker").orderBy("ts")
    return kept.select("ticker", "ts", F.row_number().over(oldest).cast("int").alias("position"),
                       "open", "high", "low", "close", "volume")


def ma_snapshot(candles: DataFrame, as_of=dt.datetime(2024, 12, 31, 20, 0),
                daily_days: int = 60, intraday_days: int = 4) -> DataFrame:
    """Latest strict 9- and 20-bar averages from recent daily and 5-minute bars.

    Both timeframes are ranked newest first in one window (the rank filter
    keeps at most 20 rows per ticker and timeframe), then folded into one
    row per ticker.
    """
    end = wall_clock(as_of)
    d_start = wall_clock(as_of - dt.timedelta(days=daily_days))
    i_start = wall_clock(as_of - dt.timedelta(days=intraday_days))
    tf, ts = F.col("timeframe"), F.col("ts")
    recent = candles.where((ts <= end) & (((tf == "daily") & (ts >= d_start))
                                          | ((tf == "5min") & (ts >= i_start))))
    w = Window.partitionBy("ticker", "timeframe").orderBy(ts.desc())
    ranked = recent.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 20)
    close = F.col("close").cast("double")

    def mean_of(frame, n):
        sel = (tf == frame) & (F.col("_rn") <= n)
        return F.when(F.count_if(sel) == n, F.avg(F.when(sel, close)))

    return ranked.groupBy("ticker").agg(
        mean_of("daily", 9).alias("daily_ma9"), mean_of("daily", 20).alias("daily_ma20"),
        mean_of("5min", 9).alias("intraday_ma9"), mean_of("5min", 20).alias("intraday_ma20"))


def chart_series(candles: DataFrame, timeframe: str = "daily", as_of=dt.date(2024, 12, 31),
                 days: int = 365, periods=(20, 50, 200)) -> DataFrame:
    """Pack each ticker's trailing ``days`` of candles and strict averages into ordered arrays.

    An average whose period exceeds the series length is NULL as a whole.
    """
    tf = canonical_timeframe(timeframe)
    start = as_of - dt.timedelta(days=days)
    date = F.to_date("ts")
    df = candles.where((F.col("timeframe") == tf) & (date >= F.lit(start)) & (date <= F.lit(as_of)))
    w = series_window()
    df = df.withColumns({f"ma{n}": sma_strict_col(n, w) for n in periods})
    fields = ["ts", "open", "high", "low", "close", "volume"] + [f"ma{n}" for n in periods]
    packed = df.groupBy("ticker").agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias("_s"), F.count("*").alias("_n"))
    def field(name):
        return F.transform("_s", lambda s: s.getField(name))

    cols = [field(c).alias(c) for c in fields[:6]]
    for n in periods:
        arr = field(f"ma{n}")
        cols.append(F.when(F.col("_n") >= n, arr).alias(f"ma{n}"))
    return packed.select("ticker", *cols)


def macro_by_date(candles: DataFrame, tickers=MACRO_TICKERS) -> DataFrame:
    """One row per date with each macro ticker's daily open and close side by side.

    Conditional aggregation in one pass; nothing is carried across dates.
    """
    daily = candles.where((F.col("timeframe") == "daily") & F.col("ticker").isin(list(tickers)))
    aggs = []
    for t in tickers:
        p = t.lower()
        aggs.append(F.max(F.when(F.col("ticker") == t, F.col("open").cast("double"))).alias(f"{p}_open"))
        aggs.append(F.max(F.when(F.col("ticker") == t, F.col("close").cast("double"))).alias(f"{p}_close"))
    return daily.groupBy(F.to_date("ts").alias("date")).agg(*aggs)


def attach_macro(df: DataFrame, candles: DataFrame, tickers=MACRO_TICKERS) -> DataFrame:
    """Left-join same-day macro opens and closes onto rows keyed by ``date``.

    The macro table has one row per calendar date whatever the number of
    tickers, so it is broadcast.
    """
    return df.join(F.broadcast(macro_by_date(candles, tickers)), "date", "left")


def daily_with_macro(candles: DataFrame) -> DataFrame:
    """Every daily bar with same-day VIX and 10-year yield opens and closes."""
    daily = candles.where(F.col("timeframe") == "daily").withColumn("date", F.to_date("ts"))
    return (attach_macro(daily, candles)
            .select("ticker", "date", "open", "high", "low", "close", "volume",
                    "vix_open", "vix_close", "us10y_open", "us10y_close"))


def price_as_of(requests: DataFrame, candles: DataFrame) -> DataFrame:
    """Backward as-of price per request: that day's open, else the latest earlier close.

    No pairs are formed and no partition holds a ticker's whole history:

    1. Requests and daily bars are unioned and windowed per ticker and
       *calendar month* (bars before requests on the same date); a running
       ``last(..., ignorenulls)`` gives each request the latest bar of its
       month up to its date.
    2. For requests whose month has no earlier bar, the latest bar of any
       earlier month comes from a month-level table (one row per ticker and
       month holding bars or requests), with the same running ``last`` per
       ticker.  A hot ticker thus spreads over its months, and the per-ticker
       step only sees one row per month.
    """
    daily = candles.where(F.col("timeframe") == "daily").withColumn("date", F.to_date("ts"))
    bar = F.struct(F.col("date").alias("d"), F.col("open").alias("o"), F.col("close").alias("c"))
    bars = daily.select("ticker", "date", F.lit(0).alias("_kind"), F.lit(None).cast("long").alias("request_id"),
                        bar.alias("_bar"))
    bar_type = bars.schema["_bar"].dataType
    reqs = requests.select("ticker", "date", F.lit(1).alias("_kind"), "request_id",
                           F.lit(None).cast(bar_type).alias("_bar"))
    month = F.trunc("date", "month")
    both = bars.unionByName(reqs).withColumn("_month", month)
    in_month = (Window.partitionBy("ticker", "_month").orderBy("date", "_kind")
                .rowsBetween(Window.unboundedPreceding, 0))
    asked = (both.withColumn("_last", F.last("_bar", ignorenulls=True).over(in_month))
             .where(F.col("_kind") == 1))
    month_bars = (daily.groupBy("ticker", month.alias("_month"))
                  .agg(F.max_by(bar, F.col("date")).alias("_bar")).withColumn("_kind", F.lit(0)))
    month_asks = (requests.select("ticker", month.alias("_month")).distinct()
                  .withColumn("_bar", F.lit(None).cast(bar_type)).withColumn("_kind", F.lit(-1)))
    earlier = (Window.partitionBy("ticker").orderBy("_month", "_kind")
               .rowsBetween(Window.unboundedPreceding, 0))
    carry = (month_bars.unionByName(month_asks)
             .withColumn("_carry", F.last("_bar", ignorenulls=True).over(earlier))
             .where(F.col("_kind") == -1).select("ticker", "_month", "_carry"))
    joined = asked.join(carry, ["ticker", "_month"], "left")
    last = F.coalesce(F.col("_last"), F.col("_carry"))
    same_day = last["d"] == F.col("date")
    return joined.select("request_id",
                         F.when(same_day, last["o"]).otherwise(last["c"]).alias("price"),
                         last["d"].alias("source_date"))
