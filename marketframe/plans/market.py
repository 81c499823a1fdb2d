"""Whole-table jobs over the stored candle table.

Each job takes a session and the folder holding the tables, reads what it
needs with declared schemas and returns a lazy DataFrame.  Parameters
default to the values the model and chart code use.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.functions.clock import PREMARKET_SESSION, REGULAR_SESSION
from marketframe.operators import candles as candles_ops
from marketframe.operators import indicators, labels, sessions
from marketframe.plans import features
from marketframe.session import run_dir
from marketframe.sources import sinks
from marketframe.sources.tables import read_table


def candles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "candles")


def first_touch_labels(spark: SparkSession, root: str, up=labels.UP, down=labels.DOWN) -> DataFrame:
    """For every ticker and day: did price first rise by ``up`` or fall by ``down`` from the open?"""
    return labels.first_touch_labels(candles(spark, root), up, down)


def label_distribution(spark: SparkSession, root: str) -> DataFrame:
    """First-touch class balance per ticker and month."""
    return labels.label_distribution(first_touch_labels(spark, root))


def open_close_labels(spark: SparkSession, root: str, open_ticker_map=None,
                      close_ticker_map=None) -> DataFrame:
    """Close-above-open labels per daily bar."""
    return labels.open_close_labels(candles(spark, root), open_ticker_map, close_ticker_map)


def session_bars(spark: SparkSession, root: str, start_time=REGULAR_SESSION[0],
                 end_time=REGULAR_SESSION[1]) -> DataFrame:
    """5-minute bars of one session window, tagged with their trading date."""
    return sessions.session_bars(candles(spark, root), start_time, end_time)


def session_moving_averages(spark: SparkSession, root: str, start_time=PREMARKET_SESSION[0],
                            end_time=PREMARKET_SESSION[1]) -> DataFrame:
    """Pre-market averages per bar, restarting every day."""
    return sessions.session_moving_averages(candles(spark, root), start_time, end_time)


def premarket_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-day pre-market summary used by the touch model."""
    return sessions.premarket_summary(candles(spark, root))


def premarket_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per-day pre-market trend used by the direction model."""
    return sessions.premarket_trend(candles(spark, root))


def session_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Stored pre-market and regular-session bars per ticker and day against a full session."""
    return sessions.session_coverage(candles(spark, root))


def sma_partial(spark: SparkSession, root: str, n: int = 9, timeframe: str = "daily") -> DataFrame:
    """Moving average of close accepting short windows."""
    return indicators.sma_partial(candles(spark, root), n, timeframe)


def sma_strict(spark: SparkSession, root: str, n: int = 9, timeframe: str = "daily") -> DataFrame:
    """Moving average of close, NULL until a full window exists."""
    return indicators.sma_strict(candles(spark, root), n, timeframe)


def overnight_gap(spark: SparkSession, root: str) -> DataFrame:
    """Percent gap from the previous daily close to the open."""
    return indicators.overnight_gap(candles(spark, root))


def return_slope(spark: SparkSession, root: str, m: int = 9, n: int = 3,
                 timeframe: str = "daily") -> DataFrame:
    """Slope of the recent percent changes of a moving average."""
    return indicators.return_slope(candles(spark, root), m, n, timeframe)


def bollinger_position(spark: SparkSession, root: str, n: int = 20, clip: bool = False,
                       timeframe: str = "daily") -> DataFrame:
    """Close position inside its Bollinger band."""
    return indicators.bollinger_position(candles(spark, root), n, clip, timeframe)


def realized_volatility(spark: SparkSession, root: str, n: int = 5,
                        timeframe: str = "daily") -> DataFrame:
    """Annualized realized volatility of log returns."""
    return indicators.realized_volatility(candles(spark, root), n, timeframe)


def average_true_range(spark: SparkSession, root: str, n: int = 14,
                       timeframe: str = "daily") -> DataFrame:
    """Simple average of the true range."""
    return indicators.average_true_range(candles(spark, root), n, timeframe)


def indicator_panel(spark: SparkSession, root: str) -> DataFrame:
    """All daily indicators side by side."""
    return indicators.indicator_panel(candles(spark, root))


# Views ----------------------------------------------------------------------

def read_candles_job(spark: SparkSession, root: str, timeframe: str = "daily", tickers=None,
                     start=None, end=None) -> DataFrame:
    """Scan one timeframe for chosen tickers over an inclusive time range."""
    return candles_ops.read_candles(candles(spark, root), timeframe, tickers, start, end)


def latest_bars(spark: SparkSession, root: str, **params) -> DataFrame:
    """Newest bars per ticker in a lookback window, numbered oldest first."""
    return candles_ops.latest_bars(candles(spark, root), **params)


def ma_snapshot(spark: SparkSession, root: str, **params) -> DataFrame:
    """Latest strict daily and intraday averages per ticker."""
    return candles_ops.ma_snapshot(candles(spark, root), **params)


def chart_series(spark: SparkSession, root: str, **params) -> DataFrame:
    """Trailing year of candles and averages as ordered arrays per ticker."""
    return candles_ops.chart_series(candles(spark, root), **params)


def available_periods(spark: SparkSession, root: str, level: str = "month") -> DataFrame:
    """Periods holding data per ticker and timeframe."""
    return candles_ops.available_periods(candles(spark, root), level)


def resample_candles(spark: SparkSession, root: str, target: str = "30min",
                     start_time=None, end_time=None) -> DataFrame:
    """5-minute candles rolled up to a coarser timeframe."""
    return candles_ops.resample_candles(candles(spark, root), target, start_time, end_time)


def macro_by_date(spark: SparkSession, root: str, tickers=candles_ops.MACRO_TICKERS) -> DataFrame:
    """VIX and US10Y daily opens and closes per date."""
    return candles_ops.macro_by_date(candles(spark, root), tickers)


def daily_with_macro(spark: SparkSession, root: str) -> DataFrame:
    """Daily bars with same-day macro context."""
    return candles_ops.daily_with_macro(candles(spark, root))


def price_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Price each market request at its date."""
    return candles_ops.price_as_of(read_table(spark, root, "market_requests"), candles(spark, root))


# Model inputs ---------------------------------------------------------------

def touch_features(spark: SparkSession, root: str, start=None, up=labels.UP,
                   down=labels.DOWN) -> DataFrame:
    """Nine-feature touch-model table with its first-touch label."""
    return features.touch_features(candles(spark, root), start, up, down)


def direction_features(spark: SparkSession, root: str, start=None) -> DataFrame:
    """Thirteen-feature direction-model table with its close-above-open label."""
    return features.direction_features(candles(spark, root), start)


def live_features(spark: SparkSession, root: str, as_of=None, prices: DataFrame | None = None) -> DataFrame:
    """Rows that the direction model can score before their day has closed: all days, or those of ``as_of``."""
    return features.live_features(candles(spark, root), as_of, prices)


def evaluation_inputs(spark: SparkSession, root: str, model_type: str = "touch", start=None,
                      trained_through=None, up=labels.UP, down=labels.DOWN,
                      underlying: str = "XSP") -> DataFrame:
    """A model's evaluation table with the option underlying's open and close."""
    return features.evaluation_inputs(candles(spark, root), model_type, start, trained_through,
                                      up, down, underlying)


def model_data_export(spark: SparkSession, root: str, tickers=None, start=None, end=None, up=labels.UP, down=labels.DOWN,
                      out_path: str | None = None) -> DataFrame:
    """Touch features for a ticker list and date range, written as JSON records and read back in order."""
    df = features.model_data_export(candles(spark, root), tickers, start, end, up, down)
    path = out_path or os.path.join(run_dir(spark, "model-data-export"), "records")
    sinks.export_records(df, path)
    return spark.read.schema(df.schema).json(path).orderBy("ticker", "date")
