"""Jobs that use a saved model: scoring, trade answers, evaluation and backtest; features of a day still open."""

import datetime as dt
import math
import os
import tempfile
import threading

import pytest
from pyspark.sql import functions as F
from marketframe.operators import labels, splits
from marketframe.plans import features, market, modeling
from marketframe.sources.tables import read_table


@pytest.fixture(scope="module")
def bundle(spark, data_root):
    path = os.path.join(tempfile.mkdtemp(prefix="bundle-"), "touch")
    modeling.train_touch_model(spark, data_root, path).count()
    return path


def test_requests_see_their_own_lookback_once_each(spark, data_root):
    candles = read_table(spark, data_root, "candles")
    ticker, day = features.touch_features(candles).orderBy(F.desc("date"), "ticker").select("ticker", "date").first()
    asked = spark.createDataFrame([(1, ticker, day), (2, ticker, day)], "request_id long, ticker string, date date")
    alone = (features.touch_features(candles, day - dt.timedelta(days=60))
             .where((F.col("ticker") == ticker) & (F.col("date") == day)).first())
    got = features.touch_features_at(asked, candles).collect()
    assert sorted(r.request_id for r in got) == [1, 2]
    for row in got:
        for name in features.TOUCH_FEATURES:
            assert row[name] == pytest.approx(alone[name], abs=1e-9)


def test_scores_cover_every_feature_row(spark, data_root, bundle):
    scored = modeling.score_features(spark, data_root, "touch", bundle)
    rows = features.touch_features(read_table(spark, data_root, "candles")).select("ticker", "date")
    assert sorted(scored.select("ticker", "date").collect()) == sorted(rows.collect())


def test_trade_answers_follow_the_likeliest_move(spark, data_root, bundle):
    got = modeling.predict_touch_trade(spark, data_root, bundle).collect()
    asked = [r.request_id for r in read_table(spark, data_root, "market_requests").select("request_id").collect()]
    assert sorted(r.request_id for r in got) == sorted(asked)
    for r in got:
        if r.p_up is None:
            assert r.prediction is None and r.option_type is None
            continue
        likeliest = max(zip((r.p_down, r.p_neutral, r.p_up), ("DOWN", "NEUTRAL", "UP")))[1]
        assert r.prediction == likeliest
        assert r.option_type in {"UP": ("call", None), "DOWN": ("put", None), "NEUTRAL": (None,)}[likeliest]


def test_other_tickers_close_as_label(spark, data_root):
    candles = read_table(spark, data_root, "candles")
    daily = {(r.ticker, r.date): r for r in labels.daily_bars(candles).collect()}
    ticker = next(t for t, _ in daily if t != "XSP")
    got = labels.open_close_labels(candles, close_ticker_map={ticker: "XSP"}).collect()
    assert len(got) == len(daily)
    for r in got:
        opened, closed = daily[r.ticker, r.date], daily.get(("XSP" if r.ticker == ticker else r.ticker, r.date))
        if closed is None or not opened.open:
            assert r.open_close_pct is None and r.call_put == 0
        else:
            assert r.open_close_pct == pytest.approx(float(closed.close - opened.open) / float(opened.open) * 100)


def by_key(df):
    return {(r.ticker, r.date): r for r in df.collect()}


def same_features(a, b):
    return all(a[name] == pytest.approx(b[name], abs=1e-9) for name in features.DIRECTION_FEATURES)


def test_complete_live_rows_equal_the_stored_features(spark, data_root):
    candles = read_table(spark, data_root, "candles")
    stored, live = by_key(features.direction_features(candles)), by_key(market.live_features(spark, data_root))
    opens = {k: float(r.open) for k, r in by_key(labels.daily_bars(candles)).items()}
    assert stored and set(stored) <= set(live)
    for key, row in live.items():
        assert row.carried == (key not in opens)
        if key in stored and opens[key]:
            assert row.open == opens[key] and same_features(row, stored[key])


def test_live_rows_of_missing_days_equal_a_loop_over_days(spark, data_root):
    candles = read_table(spark, data_root, "candles")
    days = sorted({d for _, d in by_key(features.direction_features(candles))})
    gone = [str(d) for d in days[5::7]]
    left = candles.where(~((F.col("timeframe") == "daily") & F.to_date("ts").cast("string").isin(gone)))
    bars, premarket = by_key(labels.daily_bars(left)), by_key(features.premarket_trend(left))
    panel = by_key(features._direction_daily(labels.daily_bars(left), features.ind.series_window()))
    live, expected = by_key(features.live_features(left)), {}
    for (ticker, day), trend in premarket.items():
        past = [d for t, d in bars if t == ticker and d < day]
        if (ticker, day) in bars or not past:
            continue
        previous = panel[ticker, max(past)]
        macro = {name: max(((d, float(r.close)) for (t, d), r in bars.items() if t == series and d <= max(past)), default=(0, None))[1]
                 for name, series in (("vix", "VIX"), ("us10y", "US10Y"))}
        row = {"premarket_pct_change": 0.0, **{n: trend[n] for n in ("pm_ma9", "pm_ma20", "pm_ma9_slope", "pm_ma20_slope")},
               **{n: previous[n] for n in ("daily_ma9_slope", "daily_ma20_slope", "bb_position", "realized_volatility")},
               **{f"{n}_{price}": macro[n] for n in macro for price in ("open", "close")}}
        if None not in row.values():
            expected[ticker, day] = row
    carried = {key: row for key, row in live.items() if row.carried}
    assert expected and set(carried) == set(expected)
    assert all(same_features(row, expected[key]) and row.open == float(bars[key[0], max(d for t, d in bars if t == key[0] and d < key[1])].close)
               for key, row in carried.items())


def test_live_rows_know_only_the_past(spark, data_root):
    candles = read_table(spark, data_root, "candles")
    live = by_key(features.live_features(candles))
    day = sorted({d for _, d in live})[-4]
    past = candles.where(F.col("ts") < F.lit((day + dt.timedelta(days=1)).isoformat()).cast("timestamp_ntz"))
    on_day = {key: row for key, row in live.items() if key[1] == day}
    assert by_key(features.live_features(candles, day)) == on_day
    assert by_key(features.live_features(past, day)) == on_day
    ticker = min(on_day)[0]
    price = spark.createDataFrame([(ticker, 1e5)], "ticker string, price double")
    priced = by_key(features.live_features(past, prices=price))
    changed = {key for key, row in priced.items() if row.open == 1e5}
    assert changed == {(ticker, day)} and priced[ticker, day].premarket_pct_change > 0


def test_evaluation_rows_carry_the_days_macro_values(spark, data_root):
    candles = read_table(spark, data_root, "candles")
    bars = by_key(labels.daily_bars(candles))
    for kind, names in (("touch", features.TOUCH_FEATURES), ("direction", features.DIRECTION_FEATURES)):
        rows = market.evaluation_inputs(spark, data_root, kind).collect()
        assert rows and all(set(r.features) == set(names) for r in rows)
        for r in rows:
            for column, ticker, price in (("vix_open", "VIX", "open"), ("vix_close", "VIX", "close"), ("us10y_open", "US10Y", "open"),
                                          ("us10y_close", "US10Y", "close"), ("option_open_price", "XSP", "open"),
                                          ("option_close_price", "XSP", "close")):
                assert r[column] == float(bars[ticker, r.date][price])


@pytest.fixture(scope="module")
def direction_bundle(spark, data_root):
    path = os.path.join(tempfile.mkdtemp(prefix="bundle-"), "direction")
    tested = modeling.train_direction_model(spark, data_root, path).collect()
    assert tested and all(0 <= r.p <= 1 and r.predicted == (r.p > 0.5) for r in tested)
    return path


def test_folds_follow_the_dates(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=3 * i) for i in range(7)]
    rows = spark.createDataFrame([(d,) for d in days * 2], "date date")
    assert {r.date: r.fold for r in splits.date_folds(rows, 2).collect()} == {d: i * 3 // 7 for i, d in enumerate(days)}


def test_direction_answers_follow_the_probability(spark, data_root, direction_bundle):
    got = {r.request_id: r for r in modeling.predict_direction_trade(spark, data_root, direction_bundle).collect()}
    asked = {r.request_id: r for r in read_table(spark, data_root, "market_requests").collect()}
    assert got.keys() == asked.keys() and any(r.p is not None for r in got.values())
    for key, r in got.items():
        if r.p is None:
            assert r.prediction is None and r.option_type is None and r.alt_strike is None
            continue
        up, spot = r.p > 0.5, asked[key].spot
        assert r.prediction == ("UP" if up else "DOWN") and r.option_type in ("call" if up else "put", None)
        assert r.alt_strike == (math.floor(spot - 6) if up else math.ceil(spot + 6))


def test_approximate_quartiles_are_near_the_exact_ones(spark, data_root):
    table = features.touch_features(read_table(spark, data_root, "candles")).toPandas()
    split = sorted(table.date.unique())[math.ceil(0.8 * table.date.nunique()) - 1]
    train = table[table.date < split]
    for r in modeling.robust_scale_approx(spark, data_root).collect():
        values = sorted(train[r.feature])
        near = values[max(0, len(values) // 2 - 2)], values[min(len(values) - 1, len(values) // 2 + 2)]
        assert near[0] <= r["median"] <= near[1]
