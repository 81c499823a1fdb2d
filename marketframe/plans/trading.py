"""Option jobs over the request and candle tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators import accounts
from marketframe.operators import options as opt
from marketframe.operators.labels import daily_bars
from marketframe.operators.candles import attach_macro
from marketframe.sources import sinks
from marketframe.sources.tables import read_table


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "market_requests")


def price_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Black-Scholes call and put values at each request's at-the-money strike."""
    return opt.atm_contracts(_requests(spark, root))


def request_chains(spark: SparkSession, root: str, years: float = opt.ONE_DAY) -> DataFrame:
    """Chains of every request, carrying spot and the request's premium cap."""
    return opt.option_chain(_requests(spark, root), years=years, carry=("max_premium",))


def option_chain(spark: SparkSession, root: str, years: float = opt.ONE_DAY) -> DataFrame:
    """43 call and 43 put strikes with prices and premiums per request."""
    return request_chains(spark, root, years).select("request_id", "option_type", "strike", "price", "premium")


def best_contract(spark: SparkSession, root: str) -> DataFrame:
    """Nearest eligible in-the-money strike per request and side."""
    return opt.best_contract(request_chains(spark, root))


def offset_contract(spark: SparkSession, root: str, offset: float = opt.OFFSET) -> DataFrame:
    """Strike six dollars in the money per request and side, with a fallback."""
    return opt.offset_contract(request_chains(spark, root), offset=offset)


def contract_returns(spark: SparkSession, root: str, remaining_years: float = 0.0) -> DataFrame:
    """Return of each request's best contract held to that day's close of its ticker."""
    reqs = _requests(spark, root)
    picks = opt.best_contract(opt.option_chain(reqs, carry=("max_premium",)))
    closes = (daily_bars(read_table(spark, root, "candles"))
              .select("ticker", "date", F.col("close").cast("double").alias("exit_spot")).distinct())
    positions = (picks.join(reqs.select("request_id", "ticker", "date", "vix", "us10y"), "request_id")
                 .join(closes, ["ticker", "date"], "inner"))
    return opt.contract_returns(positions, remaining_years=remaining_years)


def size_positions(spark: SparkSession, root: str, balances=(1000.0, 4000.0, 10000.0, 25000.0),
                   scale_by_confidence: bool = False, confidence: float = 0.55) -> DataFrame:
    """Position sizes of each request's best contracts for several account balances.

    With ``scale_by_confidence`` the share at risk follows ``confidence``, that of the model behind the trades.
    """
    trades = best_contract(spark, root).withColumn("confidence", F.lit(float(confidence)))
    return opt.size_positions(trades, balances=balances,
                              scale_by_confidence=scale_by_confidence)


def daily_option_chains(spark: SparkSession, root: str, exclude=("VIX", "US10Y")) -> DataFrame:
    """One-day chains for every ticker and trading day from stored opens, VIX and yield opens."""
    candles = read_table(spark, root, "candles")
    daily = (daily_bars(candles).where(~F.col("ticker").isin(list(exclude)))
             .select("ticker", "date", F.col("open").cast("double").alias("spot")))
    market = attach_macro(daily, candles).where(F.col("spot") != 0)
    chain = opt.option_chain(market, keys=("ticker", "date"), vix="vix_open", rate="us10y_open")
    return chain.select("ticker", "date", "option_type", "strike", "price", "premium")


def simulate_account(signals: DataFrame, candles: DataFrame, out_dir: str, initial=(1000.0, 10000.0),
                     underlying: str = "XSP") -> DataFrame:
    """Trade ``signals(ticker, date, direction, p)`` in compounding accounts; replaces the stored ledger and summary."""
    trades, path = accounts.account_trades(signals, candles, initial, underlying), os.path.join(out_dir, "simulation_ledger")
    sinks.write_table(trades, path)
    ledger = signals.sparkSession.read.schema(trades.schema).parquet(path)
    sinks.write_table(accounts.account_summary(ledger, signals, initial), os.path.join(out_dir, "simulation_summary"))
    return ledger
