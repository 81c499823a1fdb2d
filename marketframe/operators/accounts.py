"""Accounts that compound their trades, and the choice of a trading rule from earlier trades."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.operators import options as opt
from marketframe.operators.labels import daily_bars
from marketframe.operators.signals import underlying_chain, underlying_picks

ACCOUNT = ("ticker", "initial")
TRADE_COLUMNS = ["ticker", "initial", "date", "prediction", "p", "actual", "option_type", "strike", "premium",
                 "position_size", "exit_value", "performance_pct", "pnl_dollar", "balance_after", "result"]


def _trade_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the rows an account trades and add each one's size and the balance it leaves.

    Rows come sorted by account and date, so the only state is one balance.
    """
    account, balance = None, 0.0
    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in (*ACCOUNT, "weak", "premium", "performance_pct")]
        kept, sizes, profits, balances = [], [], [], []
        for i, (ticker, initial, weak, premium, performance) in enumerate(zip(*columns)):
            if (ticker, initial) != account:
                account, balance = (ticker, initial), initial
            if weak and balance < opt.SMALL_ACCOUNT:
                continue
            cost = premium * opt.CONTRACT_SIZE
            size = cost * max(1, balance * opt.DEFAULT_RISK // cost)
            profit = size * performance / 100.0
            balance += profit
            for values, value in ((kept, i), (sizes, size), (profits, profit), (balances, balance)):
                values.append(value)
        rows = batch.take(pa.array(kept, pa.int64())).drop_columns(["weak"])
        for name, values in (("position_size", sizes), ("pnl_dollar", profits), ("balance_after", balances)):
            rows = rows.append_column(name, pa.array(values, pa.float64()))
        yield rows


def account_trades(signals: DataFrame, candles: DataFrame, initial=(1000.0, 10000.0), underlying: str = "XSP",
                   max_premium: float = opt.DEFAULT_CAP) -> DataFrame:
    """The trades of one compounding account per ticker and ``initial`` balance.

    ``signals(ticker, date, direction, p)`` are taken by date. An account below
    5,000 skips weak signals; a quarter of its balance, but at least one
    contract, goes into each trade, also when the balance can't pay for it.
    Days without a contract of a positive premium are skipped. Repeated
    signals count once. A sorted scan carries each balance from trade to trade.
    """
    opens = daily_bars(candles).select("ticker", "date", F.col("open").cast("double").alias("t_open"))
    side = F.when(F.col("direction") == "UP", "call").otherwise("put")
    # Two rows a trading day, whatever the number of tickers.
    picks = F.broadcast(underlying_picks(candles, max_premium, underlying))
    rows = (signals.select("ticker", "date", "direction", "p").distinct().join(opens, ["ticker", "date"], "left")
            .withColumn("side", side).join(picks, ["date", "side"]))
    exit_value = opt.intrinsic_value(F.col("option_type"), F.col("strike"), F.col("u_close"))
    strong = F.coalesce(opt.tradable_signal(F.col("direction"), F.col("p"), F.lit(0.0)), F.lit(False))
    rows = rows.select(
        "ticker", F.explode(F.array(*[F.lit(float(b)) for b in initial])).alias("initial"), "date",
        F.col("direction").alias("prediction"), "p", F.when(F.col("u_close") > F.col("t_open"), "UP").otherwise("DOWN").alias("actual"),
        "option_type", "strike", "premium", exit_value.alias("exit_value"),
        ((exit_value / F.col("premium") - 1.0) * 100.0).alias("performance_pct"), (~strong).alias("weak"))
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.drop("weak").schema)
    traded = (rows.repartition(*ACCOUNT).sortWithinPartitions(*ACCOUNT, "date")
              .mapInArrow(_trade_in_order, f"{kinds}, position_size double, pnl_dollar double, balance_after double"))
    return traded.withColumn("result", F.when(F.col("pnl_dollar") > 0, "WIN").otherwise("LOSS")).select(*TRADE_COLUMNS)


def account_summary(trades: DataFrame, signals: DataFrame, initial=(1000.0, 10000.0)) -> DataFrame:
    """Final balance, total return in percent, trades, wins and win rate of every account with a signal."""
    accounts = signals.select("ticker").distinct().withColumn("initial", F.explode(F.array(*[F.lit(float(b)) for b in initial])))
    per = trades.groupBy(*ACCOUNT).agg(F.max_by("balance_after", "date").alias("last"), F.count("*").alias("n"),
                                       F.count_if(F.col("result") == "WIN").alias("won"))
    final, n, won = F.coalesce("last", "initial"), F.coalesce("n", F.lit(0)), F.coalesce("won", F.lit(0))
    return accounts.join(per, [*ACCOUNT], "left").select(
        *ACCOUNT, final.alias("final_balance"), (F.try_divide(final, F.col("initial")) * 100.0 - 100.0).alias("total_return_pct"),
        n.alias("trades"), won.alias("wins"), F.coalesce(F.try_divide(won, n), F.lit(0.0)).alias("win_rate"))


def _split_date(candles: DataFrame, underlying: str):
    """The date at four fifths of the underlying's trading days; one array element a day."""
    days = F.sort_array(F.collect_set("date"))
    at = F.ceil(F.size("days") * 4 / F.lit(5)).cast("int")
    return (daily_bars(candles).where(F.col("ticker") == underlying).agg(days.alias("days"))
            .select(F.when(F.size("days") > 0, F.try_element_at("days", at))).first()[0])


def choose_strategy(signals: DataFrame, candles: DataFrame, offsets=(0, 2, 4, 6, 8, 10), gates=(0.5, 0.55, 0.6),
                    split_date=None, underlying: str = "XSP") -> DataFrame:
    """Mean return of every offset and gate before and from ``split_date`` on; the best earlier one is ``chosen``.

    A signal trades when it is at least as sure as the gate, on the strike
    ``offset`` dollars in the money. Signals are counted per date, side and
    gate before they meet the contracts, so the join has a few rows per
    trading day. Equal returns prefer the smaller offset, then the smaller gate.
    """
    split = F.lit(split_date or _split_date(candles, underlying)).cast("date")
    each = lambda values: F.explode(F.array(*[F.lit(float(v)) for v in values]))
    contracts = (underlying_chain(candles, underlying).where("premium > 0").withColumn("offset", each(offsets))
                 .where(F.col("strike") == opt.offset_target(F.col("option_type"), F.col("spot"), F.col("offset"))))
    value = opt.intrinsic_value(F.col("option_type"), F.col("strike"), F.col("u_close"))
    contracts = contracts.select("date", F.col("option_type").alias("side"), "offset", (value / F.col("premium") - 1.0).alias("return"))
    # 1 - gate rounded like p, so that 0.45 passes a gate of 0.55.
    sure = F.when(F.col("direction") == "UP", F.round("p", 9)).otherwise(F.round(1.0 - F.round("p", 9), 9))
    counted = (signals.select("ticker", "date", "direction", "p").distinct().withColumn("gate", each(gates))
               .where(sure >= F.col("gate"))
               .groupBy("date", F.when(F.col("direction") == "UP", "call").otherwise("put").alias("side"), "gate")
               .agg(F.count("*").alias("n")))
    earlier, sums = F.col("date") < split, []
    for name, part in (("earlier", earlier), ("later", ~earlier)):
        sums += [F.coalesce(F.sum(F.when(part, F.col("n"))), F.lit(0)).alias(f"{name}_trades"),
                 F.sum(F.when(part, F.col("n") * F.col("return"))).alias(f"{name}_sum")]
    totals = counted.join(contracts, ["date", "side"]).groupBy("offset", "gate").agg(*sums)
    grid = candles.sparkSession.createDataFrame([(float(o), float(g)) for o in offsets for g in gates], "offset double, gate double")
    table = grid.join(totals, ["offset", "gate"], "left").select(
        "offset", "gate", *[c for name in ("earlier", "later") for c in (
            F.coalesce(f"{name}_trades", F.lit(0)).alias(f"{name}_trades"),
            F.try_divide(f"{name}_sum", f"{name}_trades").alias(f"{name}_return"))])
    # The table has one row per offset and gate, so one task ranks it.
    place = F.row_number().over(Window.orderBy(F.round("earlier_return", 9).desc_nulls_last(), "offset", "gate"))
    return table.withColumn("chosen", (place == 1) & F.col("earlier_return").isNotNull())
