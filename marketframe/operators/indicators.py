"""Row-counted window indicators over one timeframe of candles.

Every frame counts rows, not calendar time, and includes the current row.
All indicators of a call share one ``Window.partitionBy("ticker").orderBy("ts")``
specification, so Spark plans a single exchange and a single sort for the
whole panel.  A ticker's series is bounded by its history at one timeframe
(about 252 daily rows a year), and the window operator spills if a very long
intraday series does not fit in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.numeric import ols_slope_weights, pct_change


def series_window(*keys: str):
    return Window.partitionBy(*(keys or ("ticker",))).orderBy("ts")


def trailing(w, n: int):
    return w.rowsBetween(-(n - 1), 0)


def of_timeframe(candles: DataFrame, timeframe: str = "daily") -> DataFrame:
    return candles.where(F.col("timeframe") == timeframe)


def _close() -> Column:
    return F.col("close").cast("double")


def sma_partial_col(n: int, w=None, value: Column | None = None) -> Column:
    """Mean over the current and up to ``n - 1`` previous rows."""
    w = w or series_window()
    return F.avg(value if value is not None else _close()).over(trailing(w, n))


def sma_strict_col(n: int, w=None, value: Column | None = None) -> Column:
    """Mean over exactly ``n`` rows; NULL until ``n`` rows exist."""
    w = w or series_window()
    v = value if value is not None else _close()
    frame = trailing(w, n)
    return F.when(F.count(v).over(frame) == n, F.avg(v).over(frame))


def slope_col(x: Column, n: int, w=None) -> Column:
    """Least-squares slope of the last ``n - 1`` percent changes of ``x``.

    ``p_t = (x_t / x_(t-1) - 1) * 100``; the slope is fitted against
    positions 0..n-2, oldest first, and is NULL for the first ``n - 1`` rows.
    Written as fixed weights over lags, so it stays a native expression.
    """
    w = w or series_window()
    weights = ols_slope_weights(n - 1)
    lags = [F.lag(x, j).over(w) for j in range(n)]
    changes = [pct_change(lags[j], lags[j + 1]) for j in range(n - 1)]  # newest first
    total = None
    for j, change in enumerate(changes):
        term = change * F.lit(weights[n - 2 - j])
        total = term if total is None else total + term
    return total


def overnight_gap_col(w=None) -> Column:
    """``(open - previous close) / previous close * 100``; NULL on the first row."""
    w = w or series_window()
    prev = F.lag(_close()).over(w)
    return F.try_divide(F.col("open").cast("double") - prev, prev) * 100.0


def bollinger_col(n: int = 20, clip: bool = False, w=None) -> Column:
    """``(close - mean) / (2 * sample stddev)`` over a full ``n``-row window.

    NULL before ``n`` rows and when the window is constant.
    """
    w = w or series_window()
    frame = trailing(w, n)
    c = _close()
    mean = F.avg(c).over(frame)
    sd = F.stddev_samp(c).over(frame)
    pos = F.when((F.count(c).over(frame) == n) & (sd != 0), (c - mean) / (sd * 2.0))
    if clip:
        pos = F.when(pos.isNotNull(), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), pos)))
    return pos


def log_return_col(w=None) -> Column:
    """``ln(close / previous close)``; NULL on the first row or a zero price."""
    w = w or series_window()
    return F.log(F.try_divide(_close(), F.lag(_close()).over(w)))


def with_realized_volatility(df: DataFrame, n: int = 5, w=None, name: str = "realized_volatility") -> DataFrame:
    """Add ``100 * sqrt(252 / n * sum(r^2))`` over the last ``n`` log returns (not de-meaned).

    NULL until ``n`` returns exist, that is for the first ``n`` rows.
    """
    w = w or series_window()
    tmp = f"_ret_{name}"
    df = df.withColumn(tmp, log_return_col(w))
    frame = trailing(w, n)
    vol = F.when(F.count(tmp).over(frame) == n,
                 F.sqrt(F.sum(F.col(tmp) * F.col(tmp)).over(frame) * (252.0 / n)) * 100.0)
    return df.withColumn(name, vol).drop(tmp)


def with_average_true_range(df: DataFrame, n: int = 14, w=None) -> DataFrame:
    """Add ``true_range`` and its plain ``n``-row mean ``atr`` (NULL until ``n`` rows)."""
    w = w or series_window()
    h, lo = F.col("high").cast("double"), F.col("low").cast("double")
    prev = F.lag(_close()).over(w)
    tr = F.greatest(h - lo, F.abs(h - prev), F.abs(lo - prev))
    df = df.withColumn("true_range", tr)
    frame = trailing(w, n)
    return df.withColumn("atr", F.when(F.count("true_range").over(frame) == n,
                                       F.avg("true_range").over(frame)))


# Single-indicator operators ------------------------------------------------

def sma_partial(candles: DataFrame, n: int = 9, timeframe: str = "daily") -> DataFrame:
    return (of_timeframe(candles, timeframe)
            .select("ticker", "ts", "close", sma_partial_col(n).alias("sma")))


def sma_strict(candles: DataFrame, n: int = 20, timeframe: str = "daily") -> DataFrame:
    return (of_timeframe(candles, timeframe)
            .select("ticker", "ts", "close", sma_strict_col(n).alias("sma")))


def overnight_gap(candles: DataFrame) -> DataFrame:
    return (of_timeframe(candles, "daily")
            .select("ticker", F.to_date("ts").alias("date"),
                    overnight_gap_col().alias("premarket_pct_change")))


def return_slope(candles: DataFrame, m: int = 9, n: int = 3, timeframe: str = "daily") -> DataFrame:
    df = of_timeframe(candles, timeframe).withColumn("_x", sma_partial_col(m))
    return df.select("ticker", "ts", slope_col(F.col("_x"), n).alias("slope"))


def bollinger_position(candles: DataFrame, n: int = 20, clip: bool = False,
                       timeframe: str = "daily") -> DataFrame:
    return (of_timeframe(candles, timeframe)
            .select("ticker", "ts", bollinger_col(n, clip).alias("bb_position")))


def realized_volatility(candles: DataFrame, n: int = 5, timeframe: str = "daily") -> DataFrame:
    df = with_realized_volatility(of_timeframe(candles, timeframe), n)
    return df.select("ticker", "ts", "realized_volatility")


def average_true_range(candles: DataFrame, n: int = 14, timeframe: str = "daily") -> DataFrame:
    df = with_average_true_range(of_timeframe(candles, timeframe), n)
    return df.select("ticker", "ts", "true_range", "atr")


def indicator_panel(candles: DataFrame) -> DataFrame:
    """Every daily indicator with its default parameters, one row per daily bar."""
    w = series_window()
    df = of_timeframe(candles, "daily").withColumns({
        "date": F.to_date("ts"),
        "ma9": sma_partial_col(9, w),
        "ma20": sma_partial_col(20, w),
        "ma50": sma_strict_col(50, w),
        "ma200": sma_strict_col(200, w),
        "bb_position": bollinger_col(20, False, w),
        "premarket_pct_change": overnight_gap_col(w),
    })
    df = df.withColumns({"ma9_slope": slope_col(F.col("ma9"), 3, w),
                         "ma20_slope": slope_col(F.col("ma20"), 5, w)})
    df = with_realized_volatility(df, 5, w)
    df = with_average_true_range(df, 14, w)
    return df.select("ticker", "date", "close", "ma9", "ma20", "ma50", "ma200", "ma9_slope",
                     "ma20_slope", "bb_position", "realized_volatility", "atr",
                     "premarket_pct_change")
