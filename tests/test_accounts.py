"""Compounding accounts and the choice of a trading rule against plain loops."""

import datetime as dt
import math
import random
from decimal import Decimal

import pytest

from marketframe.operators import accounts
from marketframe.operators.signals import underlying_chain
from marketframe.plans import trading
from marketframe.sources.schemas import CANDLES

OFFSETS, GATES = (0, 2, 4, 6, 8, 10), (0.5, 0.55, 0.6)


@pytest.fixture(scope="module")
def market(spark):
    """Made-up daily bars of an underlying, its macro series and two tickers, and signals of these."""
    dice, bars, signals = random.Random(5), [], []
    for i in range(60):
        day = dt.datetime(2024, 1, 1) + dt.timedelta(days=i)
        spot = 500 + dice.uniform(-20, 20)
        prices = {"XSP": (spot, spot + dice.uniform(-9, 9)), "VIX": (14, 15), "US10Y": (4.1, 4.2), "A": (50, 51), "B": (600, 50)}
        if i == 7:
            del prices["XSP"]
        bars += [(t, "daily", day, *[Decimal(f"{v:.2f}") for v in (o, o, o, c)], 1) for t, (o, c) in prices.items()]
        for ticker in "AB":
            p = dice.choice([0.3, 0.4, 0.45, 0.48, 0.52, 0.55, 0.7, None])
            signals.append((ticker, day.date(), "UP" if (p or 0) > 0.5 else "DOWN", p))
    signals.append(signals[0])
    return (spark.createDataFrame(signals, "ticker string, date date, direction string, p double"),
            spark.createDataFrame(bars, CANDLES), sorted(set(signals), key=lambda s: s[:2]))


@pytest.fixture(scope="module")
def chain(market):
    return {(r.date, r.option_type, r.strike): r for r in underlying_chain(market[1]).collect()}


def _value(contract):
    return max(0.0, (contract.u_close - contract.strike) * (1 if contract.option_type == "call" else -1))


def test_accounts_follow_their_balance(spark, market, chain, tmp_path):
    signals, candles, rows = market
    opens = {r.date: r.spot for r in chain.values()}
    expected = {}
    for initial in (1000.0, 10000.0):
        balances = {"A": initial, "B": initial}
        for ticker, date, direction, p in rows:
            balance = balances[ticker]
            sure = p is not None and (p >= 0.55 if direction == "UP" else p <= 0.45)
            if date not in opens or not (sure or balance >= 5000):
                continue
            side, step = ("call", -6) if direction == "UP" else ("put", 6)
            contract = chain[date, side, float(round(opens[date] + step))]
            size = 100 * contract.premium * max(1, math.floor(0.25 * balance / (100 * contract.premium)))
            balances[ticker] = balance + size * (_value(contract) / contract.premium - 1)
            expected[ticker, initial, date] = (contract.strike, size, balances[ticker])
    got = trading.simulate_account(signals, candles, str(tmp_path)).collect()
    assert len(got) == len(expected) > 100
    for r in got:
        assert (r.strike, r.position_size, r.balance_after) == pytest.approx(expected[r.ticker, r.initial, r.date])
        assert r.result == ("WIN" if r.pnl_dollar > 0 else "LOSS")
    summary = spark.read.parquet(str(tmp_path / "simulation_summary")).collect()
    assert len(summary) == 4
    for s in summary:
        own = sorted((r for r in got if (r.ticker, r.initial) == (s.ticker, s.initial)), key=lambda r: r.date)
        assert (s.trades, s.wins, s.final_balance) == (len(own), sum(r.result == "WIN" for r in own), own[-1].balance_after)


def test_strategy_is_chosen_from_earlier_trades(market, chain):
    signals, candles, rows = market
    days = sorted({r.date for r in chain.values()})
    split, opens = days[math.ceil(0.8 * len(days)) - 1], {r.date: r.spot for r in chain.values()}
    expected = {}
    for offset in OFFSETS:
        for gate in GATES:
            parts = ([], [])
            for _, date, direction, p in rows:
                up = direction == "UP"
                if p is None or date not in opens or not (p >= gate if up else p <= round(1 - gate, 9)):
                    continue
                contract = chain.get((date, "call" if up else "put", float(round(opens[date] + (-offset if up else offset)))))
                if contract and contract.premium > 0:
                    parts[date >= split].append(_value(contract) / contract.premium - 1)
            expected[offset, gate] = [x for part in parts for x in (len(part), sum(part) / len(part) if part else None)]
    got = {(r.offset, r.gate): r for r in accounts.choose_strategy(signals, candles).collect()}
    assert got.keys() == expected.keys()
    for key, r in got.items():
        assert [r.earlier_trades, r.earlier_return, r.later_trades, r.later_return] == pytest.approx(expected[key])
    best = min(expected, key=lambda k: (-round(expected[k][1], 9), *k))
    assert [k for k, r in got.items() if r.chosen] == [best]


def test_no_signals_choose_nothing(market):
    signals, candles, _ = market
    rows = accounts.choose_strategy(signals.where("false"), candles.where("false")).collect()
    assert len(rows) == 18 and not any(r.chosen or r.earlier_trades or r.later_trades for r in rows)
    assert accounts.account_trades(signals.where("false"), candles).count() == 0
