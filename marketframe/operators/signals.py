"""From class probabilities to decisions, scores, ledgers and summaries.

Classes are 0 (down), 1 (neutral) and 2 (up).  All operators work on every
ticker at once; running balances are per-ticker windows (one row per
trading day) except the account-wide option ledger, whose running total
is built from per-date subtotals so no single task sees all trades.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.operators import options as opt
from marketframe.operators.candles import macro_by_date
from marketframe.operators.labels import daily_bars

CLASS_NAMES = {0: "DOWN", 1: "NEUTRAL", 2: "UP"}
WIN_PAYOFF = 0.25


def predicted_class(p_down: Column, p_neutral: Column, p_up: Column) -> Column:
    """Index of the largest probability, the lowest index on ties."""
    return (F.when((p_down >= p_neutral) & (p_down >= p_up), F.lit(0))
            .when(p_neutral >= p_up, F.lit(1))
            .otherwise(F.lit(2)))


def decode_predictions(probs: DataFrame, keys=("ticker", "date")) -> DataFrame:
    """Predicted class, confidence and forced direction (three-class); call for the binary ``p``."""
    pd_, pn, pu, p = F.col("p_down"), F.col("p_neutral"), F.col("p_up"), F.col("p")
    return probs.select(
        *keys, "p_down", "p_neutral", "p_up",
        predicted_class(pd_, pn, pu).cast("int").alias("predicted"),
        F.greatest(pd_, pn, pu).alias("confidence"),
        F.when(pu > pd_, "UP").otherwise("DOWN").alias("forced_direction"),
        "p",
        F.when(p > 0.5, 2).otherwise(0).cast("int").alias("binary_predicted"))


def confusion_matrix(pairs: DataFrame, classes=(0, 1, 2)) -> DataFrame:
    """Counts by actual and predicted class, zero-filled to the full grid."""
    spark = pairs.sparkSession
    grid = spark.createDataFrame([(a, p) for a in classes for p in classes], "actual int, predicted int")
    counts = pairs.groupBy(F.col("actual").cast("int").alias("actual"),
                           F.col("predicted").cast("int").alias("predicted")).count()
    return (grid.join(F.broadcast(counts), ["actual", "predicted"], "left")
            .select("actual", "predicted", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def classification_report(pairs: DataFrame, classes=(0, 1, 2)) -> DataFrame:
    """Accuracy, per-class precision, recall, F1 and support, and macro and weighted averages.

    One global aggregation computes every count; undefined ratios are 0.
    """
    a, p = F.col("actual"), F.col("predicted")
    aggs = [F.count("*").alias("n"), F.count_if(a == p).alias("correct")]
    for c in classes:
        aggs += [F.count_if((a == c) & (p == c)).alias(f"tp{c}"),
                 F.count_if(p == c).alias(f"pred{c}"), F.count_if(a == c).alias(f"act{c}")]
    totals = pairs.agg(*aggs)

    def ratio(x, y):
        return F.coalesce(F.try_divide(x.cast("double"), y.cast("double")), F.lit(0.0))

    rows = []
    precs, recs, f1s, sups = [], [], [], []
    for c in classes:
        prec = ratio(F.col(f"tp{c}"), F.col(f"pred{c}"))
        rec = ratio(F.col(f"tp{c}"), F.col(f"act{c}"))
        f1 = F.coalesce(F.try_divide(prec * rec * 2.0, prec + rec), F.lit(0.0))
        sup = F.col(f"act{c}").cast("long")
        precs.append(prec)
        recs.append(rec)
        f1s.append(f1)
        sups.append(sup)
        rows.append(F.struct(F.lit(str(c)).alias("label"), prec.alias("precision"), rec.alias("recall"),
                             f1.alias("f1"), sup.alias("support")))
    n = F.col("n").cast("long")
    k = float(len(classes))
    rows.append(F.struct(F.lit("macro_avg").alias("label"), (sum(precs) / k).alias("precision"),
                         (sum(recs) / k).alias("recall"), (sum(f1s) / k).alias("f1"), n.alias("support")))

    def weighted(vals):
        return ratio(sum(v * s for v, s in zip(vals, sups)), n)

    rows.append(F.struct(F.lit("weighted_avg").alias("label"), weighted(precs).alias("precision"),
                         weighted(recs).alias("recall"), weighted(f1s).alias("f1"), n.alias("support")))
    acc = ratio(F.col("correct"), F.col("n"))
    rows.append(F.struct(F.lit("accuracy").alias("label"), acc.alias("precision"), acc.alias("recall"),
                         acc.alias("f1"), n.alias("support")))
    return totals.select(F.inline(F.array(*rows)))


def neutral_day_payoff(open_: Column, high: Column, low: Column) -> Column:
    """Graded payoff of a neutral day by its excursion from the open; the first rule that matches wins."""
    up = F.try_divide(high, open_)
    down = F.try_divide(low, open_)
    return (F.when(up > 1.0035, 0.15).when(up > 1.002, 0.10)
            .when(down < 0.9975, -0.15).when(down < 0.998, -0.10).otherwise(0.0))


def signal_outcomes(predictions: DataFrame, labels: DataFrame, daily: DataFrame) -> DataFrame:
    """Fixed-payoff score of each non-neutral prediction.

    ``predictions`` has ``ticker, date, prediction``; ``labels`` has
    ``move_status``; ``daily`` the day's ``open, high, low``.
    """
    df = (predictions.where(F.col("prediction") != 1)
          .join(labels.select("ticker", "date", F.col("move_status").alias("actual")), ["ticker", "date"])
          .join(daily.select("ticker", "date", "open", "high", "low"), ["ticker", "date"]))
    o, h, lo = (F.col(c).cast("double") for c in ("open", "high", "low"))
    ret = F.when(F.col("actual") == 1, neutral_day_payoff(o, h, lo)).when(
        F.col("prediction") == F.col("actual"), WIN_PAYOFF).otherwise(-WIN_PAYOFF)
    return (df.withColumn("return", ret.cast("double"))
            .select("ticker", "date", F.col("prediction").cast("int").alias("prediction"),
                    F.col("actual").cast("int").alias("actual"), "return",
                    F.when(F.col("return") > 0, "WIN").when(F.col("return") < 0, "LOSS")
                    .otherwise("NEUTRAL").alias("result")))


def equity_curve(outcomes: DataFrame, initial: float = 1000.0, risk: float = 0.25,
                 keys=("ticker",)) -> DataFrame:
    """Compound returns into a running balance per ticker, staking ``risk`` of the previous balance."""
    w = Window.partitionBy(*keys).orderBy("date")
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    growth = 1.0 + F.col("return") * risk
    df = outcomes.withColumn("_bal", F.product(growth).over(running) * initial)
    df = df.withColumn("_prev", F.coalesce(F.lag("_bal").over(w), F.lit(float(initial))))
    df = df.withColumn("trade_amount", F.col("_prev") * risk)
    df = df.withColumn("pnl_dollar", F.col("trade_amount") * F.col("return"))
    return df.select(*keys, "date", "prediction", "actual", "result", "trade_amount",
                     (F.col("return") * 100.0).alias("pnl_percent"), "pnl_dollar",
                     (F.col("_prev") + F.col("pnl_dollar")).alias("balance"))


def direction_signals(probs: DataFrame, keys=("ticker", "date")) -> DataFrame:
    """Three-class probabilities as tradable directions.

    Up for class 2, down for class 0 and the forced direction for class 1;
    ``p = p_up / (p_up + p_down)`` is the gate probability.
    """
    decoded = decode_predictions(probs.withColumn("p", F.lit(None).cast("double")), keys)
    direction = (F.when(F.col("predicted") == 2, "UP").when(F.col("predicted") == 0, "DOWN")
                 .otherwise(F.col("forced_direction")))
    return decoded.select(*keys, direction.alias("direction"),
                          F.try_divide(F.col("p_up"), F.col("p_up") + F.col("p_down")).alias("p"),
                          F.col("predicted").alias("signal_class"))


def binary_signals(probs: DataFrame, keys=("ticker", "date")) -> DataFrame:
    """Binary probabilities as directions: up when ``p > 0.5``; ``p`` is the gate probability."""
    return probs.select(*keys, F.when(F.col("p") > 0.5, "UP").otherwise("DOWN").alias("direction"),
                        "p", F.when(F.col("p") > 0.5, 2).otherwise(0).cast("int").alias("signal_class"))


LEDGER_COLUMNS = ["ticker", "date", "prediction", "p", "actual", "option_type", "strike", "premium",
                  "position_size", "exit_value", "performance_pct", "pnl_dollar", "balance_after", "result"]


def underlying_chain(candles: DataFrame, underlying: str = "XSP") -> DataFrame:
    """The underlying's option chain of every day, priced at its open with that day's VIX and yield opens, and its close."""
    under = (daily_bars(candles).where(F.col("ticker") == underlying)
             .select("date", F.col("open").cast("double").alias("u_open"),
                     F.col("close").cast("double").alias("u_close")))
    context = under.join(macro_by_date(candles), "date", "left")
    return opt.option_chain(context, keys=("date",), spot="u_open", vix="vix_open", rate="us10y_open", carry=("u_close",))


def underlying_picks(candles: DataFrame, max_premium: float = opt.DEFAULT_CAP, underlying: str = "XSP",
                     offset: float = opt.OFFSET) -> DataFrame:
    """The contract to buy per date and ``side`` (call or put), where one has a positive premium."""
    return (opt.offset_contract(underlying_chain(candles, underlying), keys=("date", "u_close"), offset=offset,
                                cap=F.lit(float(max_premium)))
            .where("premium > 0").select("date", F.col("option_type").alias("side"), "option_type", "strike", "premium", "u_close"))


def option_trades(signals: DataFrame, candles: DataFrame, balance: float = 1000.0,
                  max_premium: float = opt.DEFAULT_CAP, underlying: str = "XSP",
                  offset: float = opt.OFFSET) -> DataFrame:
    """Every gated signal traded as an option on the underlying, with ``signal_class`` kept.

    The contract is bought at the underlying's open (chain priced with that
    day's VIX and yield opens) and settled at its close; days without a
    contract of a positive premium are not traded.  The chain and the
    pick depend only on the date and side, so they are computed once per
    date (two rows per date, broadcast) and joined to the signals; signal
    rows repeated in the input count once per ticker and date.
    """
    picks = underlying_picks(candles, max_premium, underlying, offset)
    opens = daily_bars(candles).select("ticker", "date", F.col("open").cast("double").alias("t_open"))
    bal = F.lit(float(balance))
    gated = signals.where(opt.tradable_signal(F.col("direction"), F.col("p"), bal))
    market = (gated.join(opens, ["ticker", "date"], "left").distinct()
              .withColumn("side", F.when(F.col("direction") == "UP", "call").otherwise("put")))
    contracts = opt.contracts_for(bal, F.col("premium"), F.lit(opt.DEFAULT_RISK))
    df = market.join(F.broadcast(picks), ["date", "side"], "inner").withColumns({
        "position_size": contracts * F.col("premium") * opt.CONTRACT_SIZE,
        "exit_value": opt.intrinsic_value(F.col("option_type"), F.col("strike"), F.col("u_close")),
    })
    df = df.withColumn("performance_pct", (F.try_divide(F.col("exit_value"), F.col("premium")) - 1.0) * 100.0)
    df = df.withColumn("pnl_dollar", F.col("position_size") * F.col("performance_pct") / 100.0)
    return df.select("ticker", "date", F.col("direction").alias("prediction"), "p",
                     F.when(F.col("u_close") > F.col("t_open"), "UP").otherwise("DOWN").alias("actual"),
                     "option_type", "strike", "premium", "position_size", "exit_value", "performance_pct",
                     "pnl_dollar", F.when(F.col("pnl_dollar") > 0, "WIN").otherwise("LOSS").alias("result"),
                     "signal_class")


def with_account_balance(trades: DataFrame, balance: float = 1000.0) -> DataFrame:
    """Add ``balance_after``: the starting balance plus cumulative P&L in date, ticker order.

    Per-date subtotals (one row per date) get a running sum in one small
    window; each date's trades then add their within-date running sum, so
    the ordering work is partitioned by date.
    """
    pnl = F.coalesce(F.col("pnl_dollar"), F.lit(0.0))
    per_date = trades.groupBy("date").agg(F.sum(pnl).alias("_day"))
    before = per_date.select("date", (F.sum("_day").over(
        Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"))
    within = Window.partitionBy("date").orderBy("ticker").rowsBetween(Window.unboundedPreceding, 0)
    return (trades.join(F.broadcast(before), "date", "left")
            .withColumn("balance_after", F.lit(float(balance)) + F.coalesce(F.col("_before"), F.lit(0.0))
                        + F.sum(pnl).over(within))
            .drop("_before"))


def option_ledger(signals: DataFrame, candles: DataFrame, balance: float = 1000.0,
                  max_premium: float = opt.DEFAULT_CAP, underlying: str = "XSP") -> DataFrame:
    """Ledger of option trades on every gated signal, with the account's running balance."""
    trades = option_trades(signals, candles, balance, max_premium, underlying)
    return with_account_balance(trades, balance).select(*LEDGER_COLUMNS)


def ledger_edges(ledger: DataFrame, n: int = 10) -> DataFrame:
    """Each ticker's first and last ``n`` trades, numbered from the earliest within either edge.

    A ticker with fewer trades shows all of them in both. One window numbers
    a ticker's trades; both edges follow from a trade's number and their count.
    """
    of_ticker = Window.partitionBy("ticker")
    number, count = F.row_number().over(of_ticker.orderBy("date")), F.count("*").over(of_ticker)
    numbered = ledger.withColumns({"_number": number, "_skipped": F.greatest(count - n, F.lit(0))})
    edges = F.array(F.struct(F.lit("first").alias("edge"), F.col("_number").alias("position")),
                    F.struct(F.lit("last").alias("edge"), (F.col("_number") - F.col("_skipped")).cast("int").alias("position")))
    return (numbered.withColumn("_edge", F.explode(F.filter(edges, lambda e: e["position"].between(1, n))))
            .select("ticker", "_edge.edge", "_edge.position", "date", "prediction", "option_type", "strike", "premium",
                    "performance_pct", "pnl_dollar", "balance_after", "result"))


def performance_summary(trades: DataFrame, signals: DataFrame, initial: float = 1000.0) -> DataFrame:
    """Per ticker with any signal: trades, wins, losses, win rate, final balance and total return.

    ``trades`` is :func:`option_trades` output (it keeps ``signal_class``).
    """
    per = trades.groupBy("ticker").agg(
        F.count("*").alias("trades"), F.count_if(F.col("result") == "WIN").alias("wins"),
        F.sum(F.coalesce(F.col("pnl_dollar"), F.lit(0.0))).alias("_pnl"),
        F.count_if(F.col("signal_class") == 1).alias("neutral_count"))
    tickers = signals.select("ticker").distinct()
    df = tickers.join(per, "ticker", "left").fillna(0, subset=["trades", "wins", "neutral_count"])
    final = F.lit(float(initial)) + F.coalesce(F.col("_pnl"), F.lit(0.0))
    return df.select(
        "ticker", F.col("trades").cast("long").alias("trades"), F.col("wins").cast("long").alias("wins"),
        (F.col("trades") - F.col("wins")).cast("long").alias("losses"),
        F.coalesce(F.try_divide(F.col("wins").cast("double"), F.col("trades").cast("double")),
                   F.lit(0.0)).alias("win_rate"),
        final.alias("final_balance"),
        ((final - initial) / initial * 100.0).alias("total_return_pct"),
        F.col("neutral_count").cast("long").alias("neutral_count"))


def recommend_trades(requests: DataFrame, best: DataFrame) -> DataFrame:
    """Option recommendation per request: best call for up, best put for down, none for neutral.

    ``requests`` has ``request_id`` and ``predicted`` (0, 1, 2); ``best`` is
    :func:`marketframe.operators.options.best_contract` output.
    """
    direction = F.element_at(F.create_map(*[F.lit(x) for kv in CLASS_NAMES.items() for x in kv]),
                             F.col("predicted"))
    side = F.when(F.col("predicted") == 2, "call").when(F.col("predicted") == 0, "put")
    reqs = requests.select("request_id", direction.alias("direction"), side.alias("_side"))
    picks = best.select("request_id", F.col("option_type").alias("_side"), "option_type", "strike", "premium")
    return (reqs.join(picks, ["request_id", "_side"], "left")
            .select("request_id", "direction", "option_type", "strike", "premium"))
