"""Decoding, metrics, payoffs, equity curves and ledgers on small hand-built tables."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from marketframe.operators import signals as sig
from marketframe.sources.schemas import CANDLES


def test_decode_examples(spark):
    probs = spark.createDataFrame([("A", dt.date(2024, 1, 2), 0.2, 0.5, 0.3, 0.51),
                                   ("B", dt.date(2024, 1, 2), 0.4, 0.2, 0.4, 0.5)],
                                  "ticker string, date date, p_down double, p_neutral double, p_up double, p double")
    got = {r.ticker: (r.predicted, r.confidence, r.forced_direction, r.binary_predicted)
           for r in sig.decode_predictions(probs).collect()}
    assert got["A"] == (1, 0.5, "UP", 2)
    assert got["B"] == (0, 0.4, "DOWN", 0)   # tie goes to the lowest index; p = 0.5 is not above 0.5


def test_confusion_and_report(spark):
    pairs = spark.createDataFrame([(0, 0), (0, 1), (1, 1), (2, 2), (2, 0), (2, 2)], "actual int, predicted int")
    cm = {(r.actual, r.predicted): r["count"] for r in sig.confusion_matrix(pairs).collect()}
    assert len(cm) == 9 and sum(cm.values()) == 6 and cm[(1, 0)] == 0 and cm[(2, 2)] == 2
    rep = {r.label: r for r in sig.classification_report(pairs).collect()}
    assert set(rep) == {"0", "1", "2", "macro_avg", "weighted_avg", "accuracy"}
    assert abs(rep["accuracy"].precision - 4 / 6) < 1e-12
    assert abs(rep["0"].precision - 0.5) < 1e-12 and abs(rep["0"].recall - 0.5) < 1e-12
    assert abs(rep["2"].recall - 2 / 3) < 1e-12 and rep["2"].support == 3
    p = [0.5, 0.5, 1.0]
    assert abs(rep["macro_avg"].precision - sum(p) / 3) < 1e-12


def test_report_undefined_ratios_are_zero(spark):
    pairs = spark.createDataFrame([(0, 0), (0, 0)], "actual int, predicted int")
    rep = {r.label: r for r in sig.classification_report(pairs).collect()}
    assert rep["1"].precision == 0.0 and rep["1"].recall == 0.0 and rep["1"].f1 == 0.0


def test_outcomes_and_equity_curve(spark):
    d1, d2, d3 = dt.date(2024, 1, 2), dt.date(2024, 1, 3), dt.date(2024, 1, 4)
    preds = spark.createDataFrame([("A", d1, 2), ("A", d2, 2), ("A", d3, 0), ("B", d1, 1)],
                                  "ticker string, date date, prediction int")
    labels = spark.createDataFrame([("A", d1, 2), ("A", d2, 0), ("A", d3, 1), ("B", d1, 1)],
                                   "ticker string, date date, move_status int")
    daily = spark.createDataFrame([("A", d1, 100.0, 101.0, 99.0), ("A", d2, 100.0, 101.0, 99.0),
                                   ("A", d3, 100.0, 100.3, 99.7), ("B", d1, 0.0, 1.0, 0.0)],
                                  "ticker string, date date, open double, high double, low double")
    out = {(r.ticker, r.date): (r["return"], r.result) for r in sig.signal_outcomes(preds, labels, daily).collect()}
    assert out == {("A", d1): (0.25, "WIN"), ("A", d2): (-0.25, "LOSS"), ("A", d3): (0.10, "WIN")}
    curve = sorted(sig.equity_curve(sig.signal_outcomes(preds, labels, daily)).collect(), key=lambda r: r.date)
    assert abs(curve[0].balance - 1062.5) < 1e-9 and abs(curve[1].balance - 996.09375) < 1e-9
    assert abs(curve[2].trade_amount - 996.09375 * 0.25) < 1e-9


def test_neutral_payoff_rule_order(spark):
    rows = spark.createDataFrame([(100.0, 100.5, 99.0), (100.0, 100.3, 99.0), (100.0, 100.1, 99.7),
                                  (100.0, 100.1, 99.79), (100.0, 100.1, 99.9), (0.0, 1.0, 0.0)],
                                 "open double, high double, low double")
    got = [r.p for r in rows.select(sig.neutral_day_payoff(rows.open, rows.high, rows.low).alias("p")).collect()]
    assert got == [0.15, 0.10, -0.15, -0.10, 0.0, 0.0]


def test_account_balance_runs_in_date_then_ticker_order(spark):
    trades = spark.createDataFrame([("B", dt.date(2024, 1, 2), 10.0), ("A", dt.date(2024, 1, 2), -5.0),
                                    ("A", dt.date(2024, 1, 3), 1.0)], "ticker string, date date, pnl_dollar double")
    got = sorted((r.date, r.ticker, r.balance_after) for r in sig.with_account_balance(trades, 1000.0).collect())
    assert got == [(dt.date(2024, 1, 2), "A", 995.0), (dt.date(2024, 1, 2), "B", 1005.0),
                   (dt.date(2024, 1, 3), "A", 1006.0)]


def _daily_candles(spark, rows):
    from decimal import Decimal
    return spark.createDataFrame(
        [(t, "daily", dt.datetime(d.year, d.month, d.day), Decimal(str(o)), Decimal(str(max(o, c))),
          Decimal(str(min(o, c))), Decimal(str(c)), 0) for t, d, o, c in rows],
        "ticker string, timeframe string, ts timestamp_ntz, open decimal(8,2), high decimal(8,2), "
        "low decimal(8,2), close decimal(8,2), volume long")


def test_option_trades_match_one_chain_per_signal(spark):
    from pyspark.sql import functions as F

    from marketframe.operators import options as opt

    d1, d2, d3 = dt.date(2024, 3, 4), dt.date(2024, 3, 5), dt.date(2024, 3, 6)
    candles = _daily_candles(spark, [
        ("XSP", d1, 510.4, 512.9), ("XSP", d2, 511.0, 507.2),
        ("VIX", d1, 14.2, 14.0), ("VIX", d2, 15.1, 16.3), ("VIX", d3, 15.0, 15.2),
        ("US10Y", d1, 4.2, 4.21), ("US10Y", d2, 4.18, 4.1), ("US10Y", d3, 4.1, 4.1),
        ("A", d1, 50.0, 51.0), ("A", d2, 52.0, 50.5), ("A", d3, 50.0, 50.0),
        ("B", d1, 20.0, 19.5), ("B", d2, 19.0, 19.2)])
    signals = spark.createDataFrame([
        ("A", d1, "UP", 0.61, 2), ("A", d1, "UP", 0.61, 2),   # the same signal twice counts once
        ("B", d1, "DOWN", 0.40, 0), ("B", d2, "DOWN", 0.30, 1), ("A", d2, "UP", 0.70, 2),
        ("B", d2, "UP", 0.52, 2),                               # too weak for a small account
        ("A", d3, "UP", 0.80, 2)],                              # no underlying bar that day
        "ticker string, date date, direction string, p double, signal_class int")
    got = {(r.ticker, r.date): r for r in sig.option_trades(signals, candles).collect()}
    assert set(got) == {("A", d1), ("B", d1), ("B", d2), ("A", d2)}

    under = {d1: (510.4, 512.9, 14.2, 4.2), d2: (511.0, 507.2, 15.1, 4.18)}
    opens = {("A", d1): 50.0, ("B", d1): 20.0, ("B", d2): 19.0, ("A", d2): 52.0}
    for (ticker, date), r in got.items():
        s_open, s_close, vix, rate = under[date]
        side = "call" if r.prediction == "UP" else "put"
        market = spark.createDataFrame([(1, s_open, vix, rate)], "request_id int, spot double, vix double, us10y double")
        chain = opt.option_chain(market).where(F.col("option_type") == side)
        pick = opt.offset_contract(chain, cap=F.lit(opt.DEFAULT_CAP)).first()
        assert (r.option_type, r.strike, r.premium) == (side, pick.strike, pick.premium)
        n = max(1, int(1000.0 * opt.DEFAULT_RISK // (opt.CONTRACT_SIZE * pick.premium)))
        exit_value = max(0.0, s_close - pick.strike) if side == "call" else max(0.0, pick.strike - s_close)
        assert abs(r.position_size - n * pick.premium * opt.CONTRACT_SIZE) < 1e-9
        assert abs(r.exit_value - exit_value) < 1e-9
        assert abs(r.performance_pct - (exit_value / pick.premium - 1.0) * 100.0) < 1e-9
        assert r.result == ("WIN" if r.pnl_dollar > 0 else "LOSS")
        assert r.actual == ("UP" if s_close > opens[(ticker, date)] else "DOWN")


def test_no_trade_without_a_premium(spark):
    # Made-up days: the underlying has no usable open on the second one, so its contracts are worth nothing.
    days = [dt.datetime(2024, 6, 3), dt.datetime(2024, 6, 4)]
    bars = [(t, "daily", d, Decimal(o), Decimal(o), Decimal(o), Decimal("101"), 1) for i, d in enumerate(days)
            for t, o in (("XSP", ("100", "0")[i]), ("AAA", "50"), ("VIX", "15"), ("US10Y", "4"))]
    signals = spark.createDataFrame([("AAA", d.date(), "UP", 0.9, 2) for d in days],
                                    "ticker string, date date, direction string, p double, signal_class int")
    ledger = sig.option_ledger(signals, spark.createDataFrame(bars, CANDLES), balance=10_000).collect()
    assert [r.date for r in ledger] == [days[0].date()] and ledger[0].premium > 0


def test_ledger_edges_number_both_ends(spark):
    rows = [(t, dt.date(2024, 1, d + 1), float(d)) for t, n in (("A", 5), ("B", 2)) for d in range(n)]
    names = ["prediction", "option_type", "strike", "premium", "performance_pct", "pnl_dollar", "result"]
    ledger = spark.createDataFrame(rows, "ticker string, date date, balance_after double").select("*", *[F.lit(1).alias(n) for n in names])
    got = sorted((r.ticker, r.edge, r.position, r.balance_after) for r in sig.ledger_edges(ledger, 3).collect())
    assert got == [("A", "first", 1, 0), ("A", "first", 2, 1), ("A", "first", 3, 2), ("A", "last", 1, 2), ("A", "last", 2, 3),
                   ("A", "last", 3, 4), ("B", "first", 1, 0), ("B", "first", 2, 1), ("B", "last", 1, 0), ("B", "last", 2, 1)]
