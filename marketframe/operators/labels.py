"""Day labels: first barrier touched, close above open, and their balance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.functions.clock import REGULAR_SESSION
from marketframe.functions.numeric import exact
from marketframe.operators.sessions import session_bars

UP = "1.005"
DOWN = "0.995"

# Three-class move labels.
DOWN_CLASS, NEUTRAL_CLASS, UP_CLASS = 0, 1, 2


def daily_bars(candles: DataFrame) -> DataFrame:
    """Daily candles with their trading ``date``."""
    return (candles.where(F.col("timeframe") == "daily")
            .withColumn("date", F.to_date("ts")))


def first_touch_labels(candles: DataFrame, up=UP, down=DOWN,
                       start_time=REGULAR_SESSION[0], end_time=REGULAR_SESSION[1]) -> DataFrame:
    """Label each ticker-day by which barrier the regular session touched first.

    Barriers are exact decimals (``open * up`` and ``open * down``), so a low
    of 113.43 touches ``114 * 0.995``.  ``move_status`` is 2 when the up
    barrier is touched strictly first, 0 when the down barrier is, and 1 when
    neither is touched or both are first touched in the same bar.  A day
    needs a daily bar and at least one session bar.

    Bars are joined to their day's open on ``(ticker, date)`` and reduced in
    one aggregation that reuses the join's partitioning.
    """
    opens = daily_bars(candles).select("ticker", "date", F.col("open").alias("day_open"))
    bars = session_bars(candles, start_time, end_time).select("ticker", "date", "ts", "high", "low")
    joined = bars.join(opens, ["ticker", "date"], "inner")
    up_hit, down_hit = barrier_hits(up, down)
    agg = joined.groupBy("ticker", "date").agg(
        F.min(F.when(up_hit, F.col("ts"))).alias("first_up_ts"),
        F.min(F.when(down_hit, F.col("ts"))).alias("first_down_ts"))
    return agg.select("ticker", "date", "first_up_ts", "first_down_ts",
                      move_status(F.col("first_up_ts"), F.col("first_down_ts")).alias("move_status"))


def barrier_hits(up=UP, down=DOWN) -> tuple[Column, Column]:
    """Whether a bar reaches ``day_open`` times ``up``, and times ``down``."""
    return F.col("high") >= F.col("day_open") * exact(up), F.col("low") <= F.col("day_open") * exact(down)


def move_status(up_ts: Column, down_ts: Column) -> Column:
    """The class of a day whose barriers were first touched at these times (NULL: never)."""
    return (F.when(up_ts.isNotNull() & (down_ts.isNull() | (up_ts < down_ts)), F.lit(UP_CLASS))
            .when(down_ts.isNotNull() & (up_ts.isNull() | (down_ts < up_ts)), F.lit(DOWN_CLASS))
            .otherwise(F.lit(NEUTRAL_CLASS)).cast("int"))


def open_close_labels(candles: DataFrame, open_ticker_map: dict | None = None,
                      close_ticker_map: dict | None = None) -> DataFrame:
    """``open_close_pct = (close - open) / open * 100`` and ``call_put = 1`` when it is positive.

    By default each ticker's own bar gives both prices.  The maps redirect
    the open or the close to another ticker's same-day bar (for example the
    option underlying's close); a missing bar or a zero open gives NULL and
    ``call_put`` 0.
    """
    daily = daily_bars(candles).select("ticker", "date", "open", "close")
    both = daily
    for mapping, column in ((open_ticker_map, "open"), (close_ticker_map, "close")):
        if mapping:
            pairs = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
            prices = daily.select(F.col("ticker").alias("source_ticker"), "date", column)
            both = (both.drop(column).withColumn("source_ticker", F.coalesce(pairs[F.col("ticker")], "ticker"))
                    .join(prices, ["source_ticker", "date"], "left"))
    o, c = F.col("open").cast("double"), F.col("close").cast("double")
    pct = F.try_divide(c - o, o) * 100.0
    return both.select("ticker", "date", pct.alias("open_close_pct"),
                       F.when(pct > 0, 1).otherwise(0).cast("int").alias("call_put"))


def label_distribution(labels: DataFrame) -> DataFrame:
    """Count first-touch outcomes per ticker and calendar month."""
    s = F.col("move_status")
    return (labels
            .groupBy("ticker", F.trunc("date", "month").alias("month"))
            .agg(F.count_if(s == DOWN_CLASS).alias("down_days"),
                 F.count_if(s == NEUTRAL_CLASS).alias("neutral_days"),
                 F.count_if(s == UP_CLASS).alias("up_days"))
            .withColumn("days", F.col("down_days") + F.col("neutral_days") + F.col("up_days"))
            .withColumn("up_share", F.col("up_days") / F.col("days")))
