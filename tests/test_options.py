"""Black-Scholes values, chains and contract selection against plain-Python versions."""

import math

from pyspark.sql import functions as F

from marketframe.functions.pricing import norm_cdf
from marketframe.operators import options as opt
from marketframe.plans import trading


def bs(kind, s, k, t, sigma, r):
    if s <= 0 or k <= 0 or t <= 0 or sigma <= 0:
        return 0.0
    def n(x):
        return 0.5 * math.erfc(-x / math.sqrt(2))
    d1 = (math.log(s / k) + (r + sigma * sigma / 2) * t) / (sigma * math.sqrt(t))
    d2 = d1 - sigma * math.sqrt(t)
    if kind == "call":
        v = s * n(d1) - k * math.exp(-r * t) * n(d2)
    else:
        v = k * math.exp(-r * t) * n(-d2) - s * n(-d1)
    return max(0.0, v)


def test_norm_cdf_accuracy(spark):
    xs = [i / 100.0 for i in range(-1000, 1001, 7)] + [-40.0, 40.0, 0.0]
    got = spark.createDataFrame([(x,) for x in xs], "x double").select("x", norm_cdf(F.col("x")).alias("n")).collect()
    for x, n in got:
        assert abs(n - 0.5 * math.erfc(-x / math.sqrt(2))) < 1e-14


def test_chain_shape_and_prices(spark):
    market = spark.createDataFrame([(1, 100.4, 20.0, 4.0, None), (2, 50.0, 0.0, 4.0, None), (3, 50.0, 15.0, None, None)],
                                   "request_id long, spot double, vix double, us10y double, max_premium double")
    chain = opt.option_chain(market).collect()
    assert {r.request_id for r in chain} == {1}
    calls = sorted(r.strike for r in chain if r.option_type == "call")
    puts = sorted(r.strike for r in chain if r.option_type == "put")
    assert calls == [float(k) for k in range(100 - 22, 100 + 21)]
    assert puts == [float(k) for k in range(101 - 20, 101 + 23)]
    for r in chain:
        expected = bs(r.option_type, 100.4, r.strike, 1 / 252, 0.2, 0.04)
        assert abs(r.price - expected) < 1e-9
        assert abs(r.premium - round(1.05 * r.price, 2)) < 0.0100001


def test_put_call_parity(spark, data_root):
    rows = trading.price_contracts(spark, data_root).join(
        spark.read.parquet(f"{data_root}/market_requests.parquet"), "request_id").collect()
    assert rows
    for r in rows:
        if r.call_price is None or r.vix is None or r.vix <= 0 or r.us10y is None:
            continue
        if r.call_price > 0 and r.put_price > 0:
            parity = r.spot - r.strike * math.exp(-r.us10y / 100 / 252)
            assert abs((r.call_price - r.put_price) - parity) < 1e-9


def brute_best(chain_rows, spot, cap):
    best = {}
    for r in chain_rows:
        itm = r.strike < spot if r.option_type == "call" else r.strike > spot
        be = r.strike + r.premium if r.option_type == "call" else r.strike - r.premium
        ok = itm and 3.0 <= r.premium <= cap and r.premium > 0 and abs(be - spot) / r.premium <= 0.15
        if ok:
            cur = best.get(r.option_type)
            if cur is None or abs(r.strike - spot) < abs(cur[0] - spot):
                best[r.option_type] = (r.strike, r.premium)
    return best


def test_best_contract_matches_brute_force(spark, data_root):
    chains = trading.request_chains(spark, data_root).collect()
    picked = {(r.request_id, r.option_type): (r.strike, r.premium) for r in trading.best_contract(spark, data_root).collect()}
    by_req = {}
    for r in chains:
        by_req.setdefault(r.request_id, []).append(r)
    expected = {}
    for rid, rows in by_req.items():
        cap = rows[0].max_premium
        cap = 10.0 if cap is None else (float("inf") if cap == 0 else cap)
        for side, v in brute_best(rows, rows[0].spot, cap).items():
            expected[(rid, side)] = v
    assert picked == expected


def test_offset_contract_prefers_offset_strike(spark):
    market = spark.createDataFrame([(1, 100.5, 20.0, 4.0, 10.0)],
                                   "request_id long, spot double, vix double, us10y double, max_premium double")
    got = {r.option_type: (r.strike, r.source) for r in opt.offset_contract(opt.option_chain(market, carry=("max_premium",))).collect()}
    # 100.5 - 6 = 94.5 rounds half to even to 94; 100.5 + 6 = 106.5 rounds to 106.
    assert got == {"call": (94.0, "offset"), "put": (106.0, "offset")}


def test_contract_returns_intrinsic(spark):
    pos = spark.createDataFrame([(1, "call", 541.0, 7.55, 540.0), (2, "put", 545.0, 5.0, 540.0)],
                                "request_id long, option_type string, strike double, premium double, exit_spot double")
    got = {r.request_id: r["return"] for r in opt.contract_returns(pos).collect()}
    assert got[1] == -1.0
    assert abs(got[2] - 0.0) < 1e-12


def test_size_positions_examples(spark):
    trades = spark.createDataFrame([(1, "call", 7.55)], "request_id long, option_type string, premium double")
    got = {r.balance: r.position_size for r in opt.size_positions(trades, balances=(1000.0, 10000.0)).collect()}
    assert abs(got[1000.0] - 755.0) < 1e-9 and abs(got[10000.0] - 2265.0) < 1e-9


def test_gate_boundary(spark):
    sig = spark.createDataFrame([("A", 0.55), ("B", 0.45), ("C", 0.5)], "ticker string, p double").withColumn(
        "date", F.current_date())
    got = {(r.ticker, r.balance): (r.direction, r.strong, r.tradable) for r in opt.gate_signals(sig).collect()}
    assert got[("A", 1000.0)] == ("UP", False, True)
    assert got[("B", 1000.0)] == ("DOWN", False, True)
    assert got[("C", 1000.0)] == ("DOWN", False, False)
    assert got[("C", 10000.0)] == ("DOWN", False, True)
