"""marketframe: market-data analytics as composable Spark DataFrame operators.

The package loads and maintains OHLCV candle tables, computes technical
indicators and pre-market features, labels trading days by which price
barrier was touched first, trains and scores direction classifiers with
Spark MLlib, prices and selects option contracts in bulk, measures signal
performance and relays live quotes with Structured Streaming.  Every
operator works on all tickers at once.

Layout:
    sources/    declared schemas, table readers, vendor and history loaders, sinks
    functions/  column expressions (session clock, exchange time, Black-Scholes)
    operators/  DataFrame -> DataFrame operators (indicators, labels, options ...)
    plans/      multi-step jobs over whole tables (features, ML, backtests)
    streaming/  Structured Streaming quote relay
"""

__version__ = "0.1.0"
