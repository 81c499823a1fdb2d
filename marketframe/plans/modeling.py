"""Whole-table modeling jobs: scaling statistics, splits, training, scoring and evaluation.

Jobs that need a model train one on the same tables first and save its
bundle below the shared folder; a caller with an existing bundle passes
``bundle_path`` instead.  Bundles are loaded once per run.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators import options as opt
from marketframe.operators import signals as sig
from marketframe.operators import splits
from marketframe.operators.candles import daily_with_macro, price_as_of
from marketframe.operators.labels import daily_bars
from marketframe.plans import features as feat
from marketframe.plans import ingest, models
from marketframe.session import run_dir
from marketframe.sources import sinks
from marketframe.sources.tables import read_table


def _candles(spark, root):
    return read_table(spark, root, "candles")


def _touch(spark, root):
    return feat.touch_features(_candles(spark, root))


def _direction(spark, root):
    return feat.direction_features(_candles(spark, root))


# Splits and scaling statistics -------------------------------------------------------

def robust_scale(spark: SparkSession, root: str, split_date=None) -> DataFrame:
    """Touch features scaled by training median and IQR, one row per row and feature."""
    df = _touch(spark, root).cache()
    split = split_date or splits.default_split_date(df)
    return splits.robust_scale(df, feat.TOUCH_FEATURES, split)


def robust_scale_approx(spark: SparkSession, root: str, split_date=None, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of each touch feature on training rows, with bounded memory."""
    df = _touch(spark, root).cache()
    split = split_date or splits.default_split_date(df)
    return splits.robust_stats_approx(df.where(splits.is_train(split)), feat.TOUCH_FEATURES, accuracy)


def standard_scale(spark: SparkSession, root: str, split_date=None) -> DataFrame:
    """Mean and population deviation of each direction feature on training rows."""
    df = _direction(spark, root).cache()
    split = split_date or splits.default_split_date(df)
    return splits.standard_stats(df.where(splits.is_train(split)), feat.DIRECTION_FEATURES)


def class_weights(spark: SparkSession, root: str, split_date=None) -> DataFrame:
    """Balanced weights of the first-touch classes on training rows."""
    df = _touch(spark, root).cache()
    split = split_date or splits.default_split_date(df)
    return splits.class_weights(df.where(splits.is_train(split)), feat.TOUCH_LABEL)


def random_holdout(spark: SparkSession, root: str, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded, partitioning-independent holdout flag per direction-feature row."""
    return splits.random_holdout(_direction(spark, root), fraction, seed).select("ticker", "date", "is_holdout")


def tail_holdout(spark: SparkSession, root: str, split_date=None, fraction: float = 0.1) -> DataFrame:
    """Per-ticker time split of touch-feature rows into train, validation and test."""
    df = _touch(spark, root).cache()
    split = split_date or splits.default_split_date(df)
    return splits.tail_holdout(df, split, fraction).select("ticker", "date", "part")


# Training --------------------------------------------------------------------------------

def train_touch_model(spark: SparkSession, root: str, bundle_path: str | None = None,
                      split_date=None) -> DataFrame:
    """Train and save the three-class touch model; return its test-period predictions."""
    path = bundle_path or run_dir(spark, "touch-model")
    return models.train_touch_model(_touch(spark, root).cache(), path, split_date)


def train_direction_model(spark: SparkSession, root: str, bundle_path: str | None = None,
                          split_date=None) -> DataFrame:
    """Train and save the binary direction model; return its test-period predictions."""
    path = bundle_path or run_dir(spark, "direction-model")
    return models.train_direction_model(_direction(spark, root).cache(), path, split_date)


def walk_forward(spark: SparkSession, root: str, folds: int = 5, out_dir: str | None = None) -> DataFrame:
    """Retrain the direction model as time moves on and score each period from what was known at the open."""
    table = feat.direction_features(_candles(spark, root), point_in_time=True)
    return models.walk_forward(table, out_dir or run_dir(spark, "walk-forward"), folds)


def train_forest(spark: SparkSession, root: str, bundle_path: str | None = None, **params) -> DataFrame:
    """Seeded random forest on touch features; holdout and test accuracy."""
    path = bundle_path or run_dir(spark, "forest-model")
    return models.train_forest(_touch(spark, root).cache(), path, **params)


def train_boosted(spark: SparkSession, root: str, bundle_path: str | None = None, **params) -> DataFrame:
    """Seeded gradient-boosted trees on direction features; holdout and test accuracy."""
    path = bundle_path or run_dir(spark, "boosted-model")
    return models.train_boosted(_direction(spark, root).cache(), path, **params)


def _bundle(spark, root, model_type: str, bundle_path: str | None):
    if bundle_path is None:
        bundle_path = run_dir(spark, f"{model_type}-model")
        trainer = train_touch_model if model_type == "touch" else train_direction_model
        trainer(spark, root, bundle_path).count()
    return models.load_bundle(spark, bundle_path)


# Scoring -----------------------------------------------------------------------------------

def score_features(spark: SparkSession, root: str, model_type: str = "touch",
                   bundle_path: str | None = None) -> DataFrame:
    """Score every feature row with a bundle, beside its open, close and macro closes."""
    model, meta = _bundle(spark, root, model_type, bundle_path)
    candles = _candles(spark, root)
    table = (feat.touch_features(candles) if meta["model_type"] == "touch"
             else feat.direction_features(candles))
    return models.score_features(table, daily_with_macro(candles), model, meta)


def _request_chains(reqs):
    return opt.option_chain(reqs, carry=("max_premium",))


def predict_touch_trade(spark: SparkSession, root: str, bundle_path: str | None = None,
                        lookback_days: int = 60) -> DataFrame:
    """Answer every prediction request with the touch model and the nearest eligible option."""
    model, meta = _bundle(spark, root, "touch", bundle_path)
    reqs = read_table(spark, root, "market_requests")
    up, down = meta["thresholds"]["up"], meta["thresholds"]["down"]
    rows = feat.touch_features_at(reqs, _candles(spark, root), lookback_days, up, down)
    models.check_features(rows, meta["features"])
    scored = models.score_probabilities(model, rows, "touch").select("request_id", "p_down", "p_neutral", "p_up")
    cls = sig.predicted_class(F.col("p_down"), F.col("p_neutral"), F.col("p_up"))
    named = F.when(F.col("p_up").isNull(), F.lit(None)).when(cls == 2, "UP").when(cls == 0, "DOWN").otherwise("NEUTRAL")
    side = F.when(named == "UP", "call").when(named == "DOWN", "put")
    answered = (reqs.select("request_id").join(scored, "request_id", "left")
                .withColumn("prediction", named).withColumn("_side", side))
    best = opt.best_contract(_request_chains(reqs)).select(
        "request_id", F.col("option_type").alias("_side"), "option_type", "strike", "premium")
    return (answered.join(best, ["request_id", "_side"], "left")
            .select("request_id", "p_down", "p_neutral", "p_up", "prediction", "option_type", "strike", "premium"))


def predict_direction_trade(spark: SparkSession, root: str, bundle_path: str | None = None,
                            lookback_days: int = 60, offset: float = opt.OFFSET) -> DataFrame:
    """Answer every prediction request with the direction model, plus a six-dollar in-the-money alternative."""
    model, meta = _bundle(spark, root, "direction", bundle_path)
    reqs = read_table(spark, root, "market_requests")
    rows = feat.direction_features_at(reqs, _candles(spark, root), lookback_days)
    models.check_features(rows, meta["features"])
    scored = models.score_probabilities(model, rows, "direction").select("request_id", F.col("p_up").alias("p"))
    prediction = F.when(F.col("p").isNull(), F.lit(None)).when(F.col("p") > 0.5, "UP").otherwise("DOWN")
    side = F.when(prediction == "UP", "call").when(prediction == "DOWN", "put")
    answered = (reqs.select("request_id", "spot").join(scored, "request_id", "left")
                .withColumn("prediction", prediction).withColumn("_side", side))
    chains = _request_chains(reqs)
    best = opt.best_contract(chains).select("request_id", F.col("option_type").alias("_side"),
                                            "option_type", "strike", "premium")
    alt_strike = F.when(F.col("_side") == "call", F.floor(F.col("spot") - offset)).when(
        F.col("_side") == "put", F.ceil(F.col("spot") + offset)).cast("double")
    alt = chains.select("request_id", F.col("option_type").alias("_side"), F.col("strike").alias("alt_strike"),
                        F.col("premium").alias("alt_premium"))
    return (answered.join(best, ["request_id", "_side"], "left")
            .withColumn("alt_strike", alt_strike)
            .join(alt, ["request_id", "_side", "alt_strike"], "left")
            .select("request_id", "p", "prediction", "option_type", "strike", "premium", "alt_strike",
                    "alt_premium"))


def morning_trades(spark: SparkSession, root: str, as_of=dt.date(2024, 12, 31), bundle_path: str | None = None,
                   out_dir: str | None = None, cap: float = opt.DEFAULT_CAP) -> DataFrame:
    """The daily run: load what has landed, build each ticker's row for ``as_of``, score it and pick an option.

    The loads write new versions of the candle table in ``out_dir``; the later
    steps read that table. Tickers without a complete row for the day are left
    out. The option is the best contract on the predicted side under ``cap``,
    NULL where none is eligible. Bars after ``as_of`` change no row.
    """
    folder = out_dir or run_dir(spark, "morning-trades")
    for load in (ingest.load_vendor_bars, ingest.load_vix_history, ingest.load_rate_history):
        load(spark, root, out_dir=folder)
    candles = ingest.stored_candles(spark, root, folder).read()
    model, meta = _bundle(spark, root, "direction", bundle_path)
    rows = feat.live_features(candles, as_of)
    models.check_features(rows, meta["features"])
    scored = models.score_probabilities(model, rows, "direction").select("ticker", "date", F.col("open").alias("spot"),
                                                                         F.col("p_up").alias("p"))
    series = {"VIX": "vix", "US10Y": "us10y"}
    asked = spark.createDataFrame([(i, t, as_of) for i, t in enumerate(series)], "request_id long, ticker string, date date")
    levels = price_as_of(asked, candles).join(asked, "request_id").agg(*[
        F.max(F.when(F.col("ticker") == t, F.col("price").cast("double"))).alias(name) for t, name in series.items()])
    # The one row of levels is the same for all tickers.
    market = scored.join(F.broadcast(levels.withColumn("date", F.lit(as_of))), "date", "left")
    picks = (opt.best_contract(opt.option_chain(market, keys=("ticker",)), keys=("ticker",), cap=F.lit(float(cap)))
             .select("ticker", F.col("option_type").alias("side"), "option_type", "strike", "premium"))
    prediction = F.when(F.col("p") > 0.5, "UP").otherwise("DOWN")
    return (market.withColumns({"prediction": prediction, "side": F.when(F.col("p") > 0.5, "call").otherwise("put")})
            .join(picks, ["ticker", "side"], "left")
            .select("ticker", "date", "spot", "vix", "us10y", "p", "prediction",
                    opt.strong_signal(F.col("prediction"), F.col("p")).alias("strong"), "option_type", "strike", "premium"))


# Evaluation ----------------------------------------------------------------------------------

def _scored_evaluation(spark, root, model, meta):
    names = meta["features"]
    start_after = meta["trained_through_date"]
    rows = feat.evaluation_inputs(_candles(spark, root), meta["model_type"], None, start_after,
                                  meta["thresholds"]["up"], meta["thresholds"]["down"])
    table = rows.select("ticker", "date", "label", "option_open_price", "option_close_price",
                        *[F.col("features")[n].alias(n) for n in names])
    return models.score_probabilities(model, table, meta["model_type"])


def evaluate_signals(spark: SparkSession, root: str, bundle_path: str | None = None,
                     out_dir: str | None = None, initial: float = 1000.0, risk: float = 0.25) -> DataFrame:
    """Evaluate a touch bundle after its training period: metrics, payoff ledger and equity curve.

    Writes the confusion matrix, the classification report and the signal
    ledger below ``out_dir`` and returns the ledger.
    """
    model, meta = _bundle(spark, root, "touch", bundle_path)
    folder = out_dir or run_dir(spark, "evaluate-signals")
    scored = _scored_evaluation(spark, root, model, meta).cache()
    preds = scored.select("ticker", "date", F.col("label").alias("actual"),
                          sig.predicted_class(F.col("p_down"), F.col("p_neutral"), F.col("p_up"))
                          .cast("int").alias("predicted"))
    sinks.write_table(sig.confusion_matrix(preds), os.path.join(folder, "confusion_matrix"))
    sinks.write_table(sig.classification_report(preds), os.path.join(folder, "classification_report"))
    labels = preds.select("ticker", "date", F.col("actual").alias("move_status")).distinct()
    outcomes = sig.signal_outcomes(preds.select("ticker", "date", F.col("predicted").alias("prediction")),
                                   labels, daily_bars(_candles(spark, root)))
    ledger = sig.equity_curve(outcomes, initial, risk)
    path = os.path.join(folder, "signal_ledger")
    sinks.write_table(ledger, path)
    scored.unpersist()
    return spark.read.schema(ledger.schema).parquet(path)


def backtest_options(spark: SparkSession, root: str, model_type: str = "touch", bundle_path: str | None = None,
                     out_dir: str | None = None, balance: float = 1000.0,
                     max_premium: float = opt.DEFAULT_CAP, underlying: str = "XSP") -> DataFrame:
    """Backtest a bundle with option trades after its training period.

    Writes the ledger and the per-ticker performance summary below
    ``out_dir`` and returns the ledger.
    """
    model, meta = _bundle(spark, root, model_type, bundle_path)
    folder = out_dir or run_dir(spark, "backtest-options")
    scored = _scored_evaluation(spark, root, model, meta).where(F.col("ticker") != underlying)
    if meta["model_type"] == "touch":
        signals = sig.direction_signals(scored.select("ticker", "date", "p_down", "p_neutral", "p_up"))
    else:
        signals = sig.binary_signals(scored.select("ticker", "date", F.col("p_up").alias("p")))
    signals = signals.cache()
    candles = _candles(spark, root)
    trades = sig.option_trades(signals, candles, balance, max_premium, underlying).cache()
    ledger = sig.with_account_balance(trades, balance).select(*sig.LEDGER_COLUMNS)
    path = os.path.join(folder, "option_ledger")
    sinks.write_table(ledger, path)
    sinks.write_table(sig.performance_summary(trades, signals, balance), os.path.join(folder, "performance"))
    trades.unpersist()
    signals.unpersist()
    return spark.read.schema(ledger.schema).parquet(path)


def tune_classifier(spark: SparkSession, root: str, family: str = "boosted", grid: dict | None = None,
                    parallelism: int | None = None) -> DataFrame:
    """Grid-search tree hyper-parameters on direction features by 3-fold cross-validated accuracy."""
    return models.tune_classifier(_direction(spark, root).cache(), family=family, grid=grid,
                                  parallelism=parallelism)
