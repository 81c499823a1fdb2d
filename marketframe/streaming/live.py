"""Today's candles and first touches from live messages.

Messages arrive late and in any order, so both results can change. What is
kept of earlier micro-batches is small and enough to find the new result:
partial candles, and the quotes that were their day's highest or lowest yet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.functions.clock import REGULAR_SESSION, clock_seconds, exchange_time
from marketframe.functions.numeric import exact, price_decimal
from marketframe.operators.labels import DOWN, UP
from marketframe.streaming import quotes as q

# Fields read from a trade message and the names they get; numbers are read as text to keep all their digits.
TRADE_FIELDS = {"T": "msg_type", "S": "symbol", "p": "price", "s": "size", "t": "trade_time"}
TRADES = [(name, T.StringType()) for name in TRADE_FIELDS]
BAR_SECONDS = 300
BAR = ["ticker", "ts"]
DAY = ["ticker", "date"]


def trades(frames: DataFrame) -> DataFrame:
    """Complete trade messages: ticker, bar ``ts`` in New York time, ``price``, ``size`` and their ``place`` in time.

    ``place`` orders by all digits of the trade's time, then frame and position.
    """
    messages = q.route_messages(frames, TRADES, list(TRADE_FIELDS.values())).where("type = 't'")
    # Digits of the fraction without zeros at the end sort like the fraction itself.
    fraction = F.regexp_replace(F.regexp_extract("m.trade_time", r"\.(\d+)", 1), "0+$", "")
    time = F.try_to_timestamp("m.trade_time")
    rows = messages.select(
        F.col("symbol").alias("ticker"), F.timestamp_seconds(F.floor(F.unix_seconds(time) / BAR_SECONDS) * BAR_SECONDS).alias("start"),
        F.round(F.col("m.price").try_cast("decimal(20,8)"), 2).alias("price"), F.col("m.size").try_cast("decimal(20,0)").alias("size"),
        F.struct(F.unix_seconds(time).alias("second"), fraction.alias("fraction"), "frame_id", "position").alias("place"))
    return rows.withColumn("ts", exchange_time(rows, "start")).drop("start").dropna(subset=["ticker", "ts", "price", "size"])


def partial_bars(trade_rows: DataFrame) -> DataFrame:
    """What some trades add to their bars; :func:`merged_bars` puts such parts together in any order."""
    point = F.struct("place", "price")
    return (trade_rows.groupBy(*BAR).agg(F.min(point).alias("first"), F.max(point).alias("last"), F.max("price").alias("high"),
                                         F.min("price").alias("low"), F.sum("size").alias("volume"))
            .withColumn("date", F.to_date("ts")))


def merged_bars(parts: DataFrame) -> DataFrame:
    """Candles of 5 minutes from all parts of their bars."""
    merged = parts.groupBy(*BAR).agg(F.min("first").alias("first"), F.max("last").alias("last"), F.max("high").alias("high"),
                                     F.min("low").alias("low"), F.sum("volume").cast("long").alias("volume"))
    prices = {"open": "first.price", "high": "high", "low": "low", "close": "last.price"}
    return merged.select("ticker", F.lit("5min").alias("timeframe"), "ts",
                         *[price_decimal(F.col(source)).alias(name) for name, source in prices.items()], "volume")


def session_quotes(quote_rows: DataFrame) -> DataFrame:
    """Two-sided quotes of the regular session with their New York ``date`` and exact bid plus ask as ``total``."""
    rows = quote_rows.where("NOT one_sided AND quote_ts IS NOT NULL AND ticker IS NOT NULL")
    rows = rows.withColumn("local", exchange_time(rows, "quote_ts"))
    day = F.date_trunc("day", "local").cast("timestamp_ntz")
    opening, closing = (day + F.make_dt_interval(secs=F.lit(clock_seconds(time))) for time in REGULAR_SESSION)
    total = F.col("bid").cast("decimal(16,6)") + F.col("ask").cast("decimal(16,6)")
    return rows.where(F.col("local").between(opening, closing)).select(
        "ticker", F.to_date("local").alias("date"), F.struct("quote_ts", "frame_id", "position").alias("place"), "mid", total.alias("total"))


def price_records(session_rows: DataFrame) -> DataFrame:
    """Quotes above or below all earlier ones of their day.

    Whatever the opening price, the first quote to reach a barrier is one of
    these, so later ones need only be compared with them.
    """
    before = Window.partitionBy(*DAY).orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    highest, lowest = F.max("total").over(before), F.min("total").over(before)
    return (session_rows.withColumns({"_highest": highest, "_lowest": lowest})
            .where("_highest IS NULL OR total > _highest OR total < _lowest").drop("_highest", "_lowest"))


def first_touches(records: DataFrame, up=UP, down=DOWN) -> DataFrame:
    """Each day's opening mid and the first quote at or beyond a barrier; NULL where none is touched."""
    days = records.groupBy(*DAY).agg(F.min_by(F.struct("mid", "total"), "place").alias("opening"),
                                     F.sort_array(F.collect_list(F.struct("place", "mid", "total"))).alias("quotes"))

    def reached(quote: Column) -> Column:
        return F.when(quote["total"] >= F.col("opening.total") * exact(up), "UP").when(
            quote["total"] <= F.col("opening.total") * exact(down), "DOWN")

    touch = F.try_element_at(F.filter("quotes", lambda quote: reached(quote).isNotNull()), F.lit(1))
    return (days.withColumn("touch", touch)
            .select(*DAY, F.col("opening.mid").alias("open"), reached(F.col("touch")).alias("direction"),
                    F.col("touch.place.quote_ts").alias("touch_ts"), "touch.mid"))
