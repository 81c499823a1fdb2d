"""Declared schemas for every input and stored table.

Nothing is inferred: readers pass these to ``spark.read.schema(...)`` so a
changed upstream file fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(8, 2)

CANDLES = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("timeframe", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("open", PRICE),
    T.StructField("high", PRICE),
    T.StructField("low", PRICE),
    T.StructField("close", PRICE),
    T.StructField("volume", T.LongType()),
])

CANDLE_COLUMNS = [f.name for f in CANDLES.fields]

VENDOR_BARS = T.StructType([
    T.StructField("load_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("timeframe", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("trade_count", T.LongType()),
    T.StructField("vwap", T.DoubleType()),
    T.StructField("landed_at", T.TimestampType()),
])

SYMBOLS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

ASSETS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("tradable", T.BooleanType()),
    T.StructField("asset_class", T.StringType()),
])

SYMBOL_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("symbols", T.StringType()),
    T.StructField("source", T.StringType()),
])

MARKET_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("spot", T.DoubleType()),
    T.StructField("vix", T.DoubleType()),
    T.StructField("us10y", T.DoubleType()),
    T.StructField("max_premium", T.DoubleType()),
])

QUOTE_FRAMES = T.StructType([
    T.StructField("frame_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

INDEX_TICKS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("ts", T.TimestampType()),
])

VIX_HISTORY = T.StructType([
    T.StructField("DATE", T.StringType()),
    T.StructField("OPEN", T.DoubleType()),
    T.StructField("HIGH", T.DoubleType()),
    T.StructField("LOW", T.DoubleType()),
    T.StructField("CLOSE", T.DoubleType()),
])

RATE_HISTORY = T.StructType([
    T.StructField("DATE", T.DateType()),
    T.StructField("DGS10", T.DoubleType()),
])

INDEX_DAILY = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("Date", T.DateType()),
    T.StructField("Open", T.DoubleType()),
    T.StructField("High", T.DoubleType()),
    T.StructField("Low", T.DoubleType()),
    T.StructField("Close", T.DoubleType()),
    T.StructField("Volume", T.LongType()),
])

TABLES = {
    "candles": CANDLES,
    "vendor_bars": VENDOR_BARS,
    "symbols": SYMBOLS,
    "assets": ASSETS,
    "symbol_requests": SYMBOL_REQUESTS,
    "market_requests": MARKET_REQUESTS,
    "quote_frames": QUOTE_FRAMES,
    "index_ticks": INDEX_TICKS,
    "vix_history": VIX_HISTORY,
    "rate_history": RATE_HISTORY,
    "index_daily": INDEX_DAILY,
}
