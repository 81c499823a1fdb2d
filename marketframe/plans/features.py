"""Model input tables: touch features, direction features and evaluation inputs.

Each builder is one lazy plan.  Daily windows share one ``ticker``
partitioning; per-day pre-market and label work is reduced to one row per
``(ticker, date)`` before it is joined to the daily rows, so the joins move
small tables.  Rows are dropped only after every window has run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.clock import PREMARKET_SESSION, REGULAR_SESSION, in_session, wall_clock
from marketframe.operators import indicators as ind
from marketframe.operators.candles import attach_macro
from marketframe.operators.labels import DOWN, UP, barrier_hits, daily_bars, move_status
from marketframe.operators.sessions import last_bar, mean_change, premarket_trend, session_bars, with_average_changes

TOUCH_FEATURES = ["premarket_pct_change", "last_pm_9ma_diff", "last_pm_20ma_diff",
                  "daily_9ma_diff", "daily_20ma_diff", "daily_ma9_slope", "daily_ma20_slope",
                  "pm_ma9_slope", "pm_ma20_slope"]
TOUCH_LABEL = "move_status"

DIRECTION_FEATURES = ["premarket_pct_change", "daily_ma9_slope", "daily_ma20_slope",
                      "pm_ma9_slope", "pm_ma20_slope", "bb_position", "realized_volatility",
                      "vix_open", "vix_close", "us10y_open", "us10y_close", "pm_ma9", "pm_ma20"]
DIRECTION_LABEL = "call_put"

MODEL_TYPES = {"touch": (TOUCH_FEATURES, TOUCH_LABEL),
               "direction": (DIRECTION_FEATURES, DIRECTION_LABEL)}


def _from_start(candles: DataFrame, start) -> DataFrame:
    """Candles on or after ``start``; windows then start there (short averages depend on it)."""
    if start is None:
        return candles
    return candles.where(F.col("ts") >= wall_clock(start))


def _pct_diff(avg: str, base: str):
    return (F.try_divide(F.col(avg), F.col(base)) - 1.0) * 100.0


def _lag_known_at_open(daily: DataFrame, w, cols) -> DataFrame:
    """Shift close-based columns one row back so a day only sees what was known at its open."""
    return daily.withColumns({c: F.lag(F.col(c)).over(w) for c in cols})


def _touch_daily(daily: DataFrame, w, point_in_time: bool = False) -> DataFrame:
    daily = daily.withColumns({
        "ma9": ind.sma_partial_col(9, w),
        "ma20": ind.sma_partial_col(20, w),
        "premarket_pct_change": ind.overnight_gap_col(w),
    })
    daily = daily.withColumns({"daily_ma9_slope": ind.slope_col(F.col("ma9"), 3, w),
                               "daily_ma20_slope": ind.slope_col(F.col("ma20"), 5, w)})
    if point_in_time:
        daily = _lag_known_at_open(daily, w, ["ma9", "ma20", "daily_ma9_slope", "daily_ma20_slope"])
    return daily


def _touch_days(src: DataFrame, up, down) -> DataFrame:
    """Pre-market summary and first-touch label of every day with a daily bar, from one pass over its 5-minute bars.

    Pre-market bars come before all others of their day, so the averages of
    their windows hold no others.
    """
    bars = session_bars(src, PREMARKET_SESSION[0], REGULAR_SESSION[1])
    opens = daily_bars(src).select("ticker", "date", F.col("open").alias("day_open"))
    premarket = F.when(in_session(F.col("ts"), *PREMARKET_SESSION), F.col("ts"))
    regular = in_session(F.col("ts"), *REGULAR_SESSION)
    touches = [F.min(F.when(regular, F.when(hit, F.col("ts")))) for hit in barrier_hits(up, down)]
    return (with_average_changes(bars.join(opens, ["ticker", "date"]))
            .groupBy("ticker", "date")
            .agg(last_bar(premarket).alias("last"), F.count_if(regular).alias("session_bars"),
                 *[t.alias(name) for t, name in zip(touches, ("up_ts", "down_ts"))])
            .select("ticker", "date", "last.*", F.when(F.col("session_bars") > 0, move_status(F.col("up_ts"), F.col("down_ts")))
                    .alias(TOUCH_LABEL))
            .select("ticker", "date", F.col("open").alias("last_pm_open"), "pm_ma9", "pm_ma20", TOUCH_LABEL,
                    mean_change(9).alias("pm_ma9_slope"), mean_change(20).alias("pm_ma20_slope")))


def _touch_assemble(daily: DataFrame, src: DataFrame, up, down, keys=("ticker", "date")) -> DataFrame:
    df = (daily.join(_touch_days(src, up, down), ["ticker", "date"], "left")
          .withColumns({"last_pm_9ma_diff": _pct_diff("pm_ma9", "last_pm_open"),
                        "last_pm_20ma_diff": _pct_diff("pm_ma20", "last_pm_open"),
                        "daily_9ma_diff": _pct_diff("ma9", "last_pm_open"),
                        "daily_20ma_diff": _pct_diff("ma20", "last_pm_open")}))
    cols = TOUCH_FEATURES + [TOUCH_LABEL]
    return df.select(*keys, *cols).dropna(subset=cols)


def touch_features(candles: DataFrame, start=None, up=UP, down=DOWN, point_in_time: bool = False) -> DataFrame:
    """Nine features and the three-class first-touch label per ticker and day.

    Rows missing any feature or the label are dropped after all windows, so
    each ticker loses its first four days and days with under two
    pre-market bars.  By default the daily averages include the same day's
    close; ``point_in_time`` uses the previous day's values instead, so a
    feature only uses what was known at the open.
    """
    src = _from_start(candles, start)
    daily = _touch_daily(daily_bars(src), ind.series_window(), point_in_time)
    return _touch_assemble(daily, src, up, down)


def _direction_daily(daily: DataFrame, w, point_in_time: bool = False) -> DataFrame:
    daily = daily.withColumns({
        "_ma9": ind.sma_partial_col(9, w),
        "_ma20": ind.sma_partial_col(20, w),
        "premarket_pct_change": ind.overnight_gap_col(w),
        "bb_position": ind.bollinger_col(20, False, w),
    })
    daily = daily.withColumns({"daily_ma9_slope": ind.slope_col(F.col("_ma9"), 3, w),
                               "daily_ma20_slope": ind.slope_col(F.col("_ma20"), 5, w)})
    daily = ind.with_realized_volatility(daily, 5, w)
    if point_in_time:
        daily = _lag_known_at_open(daily, w, ["daily_ma9_slope", "daily_ma20_slope", "bb_position",
                                              "realized_volatility"])
    return daily.withColumn(DIRECTION_LABEL,
                            F.when(F.col("close") > F.col("open"), 1).otherwise(0).cast("int"))


def _direction_assemble(daily: DataFrame, src: DataFrame, macro_source: DataFrame,
                        keys=("ticker", "date"), point_in_time: bool = False) -> DataFrame:
    pm = premarket_trend(src).drop("bars")
    df = attach_macro(daily.join(pm, ["ticker", "date"], "left"), macro_source)
    if point_in_time:
        w = ind.series_window(*[k for k in keys if k != "date"])
        df = _lag_known_at_open(df, w, ["vix_close", "us10y_open", "us10y_close"])
    cols = DIRECTION_FEATURES + [DIRECTION_LABEL]
    return df.select(*keys, *cols).dropna(subset=DIRECTION_FEATURES)


def direction_features(candles: DataFrame, start=None, point_in_time: bool = False) -> DataFrame:
    """Thirteen features and the close-above-open label per ticker and day.

    Each ticker loses its first 19 days and days with under three
    pre-market bars or without same-day VIX and US10Y bars.  With
    ``point_in_time`` the close-based indicators, the VIX close and the yield
    (published after the close) come from the previous trading day.
    """
    src = _from_start(candles, start)
    daily = _direction_daily(daily_bars(src), ind.series_window(), point_in_time)
    return _direction_assemble(daily, src, src, point_in_time=point_in_time)


def _request_windows(requests: DataFrame, candles: DataFrame, lookback_days: int):
    """The daily series from ``date - lookback_days`` to ``date`` of each ticker and date asked for.

    Requests for the same ticker and date share one series. Each is expanded
    to its calendar days and equi-joined to daily bars on ``(ticker, date)``,
    so it meets only its own window's bars.  Returns the windowed daily rows
    and the candles of the requested days (for per-day pre-market and label
    work).
    """
    wanted = requests.select("ticker", "date").distinct()
    offsets = F.explode(F.sequence(F.lit(-lookback_days), F.lit(0)))
    days = (wanted.select("ticker", F.col("date").alias("request_date"), offsets.alias("_o"))
            .withColumn("date", F.date_add(F.col("request_date"), F.col("_o"))).drop("_o"))
    daily = daily_bars(candles).join(days, ["ticker", "date"], "inner")
    day_candles = candles.join(wanted,
                               (candles.ticker == wanted.ticker) & (F.to_date(candles.ts) == wanted.date),
                               "left_semi")
    return daily, day_candles


def touch_features_at(requests: DataFrame, candles: DataFrame, lookback_days: int = 60,
                      up=UP, down=DOWN) -> DataFrame:
    """Touch features of each request's ticker on its date, from ``lookback_days`` of history.

    Windows run per ticker and date, so each request sees exactly the warm-up
    it would have had if computed alone.  Keyed by ``request_id``.
    """
    daily, day_candles = _request_windows(requests, candles, lookback_days)
    daily = _touch_daily(daily, ind.series_window("ticker", "request_date"))
    rows = _touch_assemble(daily.where(F.col("date") == F.col("request_date")), day_candles, up, down)
    return requests.select("request_id", "ticker", "date").join(rows, ["ticker", "date"])


def direction_features_at(requests: DataFrame, candles: DataFrame, lookback_days: int = 60) -> DataFrame:
    """Direction features of each request's ticker on its date, from ``lookback_days`` of history."""
    daily, day_candles = _request_windows(requests, candles, lookback_days)
    daily = _direction_daily(daily, ind.series_window("ticker", "request_date"))
    rows = _direction_assemble(daily.where(F.col("date") == F.col("request_date")), day_candles, candles)
    return requests.select("request_id", "ticker", "date").join(rows, ["ticker", "date"])


def live_features(candles: DataFrame, as_of=None, prices: DataFrame | None = None) -> DataFrame:
    """Direction features of days that may still be under way, each from what is stored up to that day.

    By default every day on which a ticker has pre-market bars; with
    ``as_of`` that day only. What a day lacks comes from the ticker's
    previous daily bar: without a daily bar of its own (``carried``) the
    indicators and all macro columns, otherwise only missing macro values;
    an open that is missing or 0 becomes the previous close. On a ticker's
    latest day a live price (``prices(ticker, price)``) is its open.
    Pre-market columns are the day's own. Days whose rows are complete equal
    :func:`direction_features`; those that still lack a feature have no row.

    One window per ticker finds every day's previous bar, whatever the number
    of days asked for.
    """
    intraday = F.col("timeframe") != "daily"
    if as_of is not None:
        day = _as_date(as_of)
        candles = candles.where((F.col("ts") < wall_clock(day + dt.timedelta(days=1)))
                                & (~intraday | (F.col("ts") >= wall_clock(day))))
    indicators = ["daily_ma9_slope", "daily_ma20_slope", "bb_position", "realized_volatility"]
    daily = (_direction_daily(daily_bars(candles), ind.series_window())
             .select("ticker", "date", F.struct("date", *[F.col(c).cast("double").alias(c) for c in ("open", "close")],
                                                *indicators).alias("bar")))
    days = daily.join(premarket_trend(candles), ["ticker", "date"], "full")
    w = Window.partitionBy("ticker").orderBy("date")
    before = F.last("bar", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    days = days.withColumn("previous", before).where("bars IS NOT NULL AND previous IS NOT NULL")
    if as_of is not None:
        days = days.where(F.col("date") == F.lit(day))
    carried, opened = F.col("bar").isNull(), F.when(F.col("bar.open") != 0, F.col("bar.open"))
    if prices is not None:
        live = prices.groupBy("ticker").agg(F.max(F.col("price").cast("double")).alias("price"))
        days = days.withColumn("latest", F.max("date").over(Window.partitionBy("ticker"))).join(live, "ticker", "left")
        opened = F.coalesce(F.when(F.col("date") == F.col("latest"), F.col("price")), opened)
    previous_close = F.col("previous.close")
    days = days.withColumns({
        "carried": carried, "open": F.coalesce(opened, previous_close), "previous_date": F.col("previous.date"),
        **{name: F.when(carried, F.col(f"previous.{name}")).otherwise(F.col(f"bar.{name}")) for name in indicators}})
    days = days.withColumn("premarket_pct_change", F.try_divide(F.col("open") - previous_close, previous_close) * 100.0)
    rows = attach_macro(days, candles).join(F.broadcast(_latest_macro(candles)), "previous_date", "left")
    rows = rows.withColumns({
        f"{series}_{price}": F.coalesce(F.when(~F.col("carried"), F.col(f"{series}_{price}")), F.col(f"{series}_latest"))
        for series in ("vix", "us10y") for price in ("open", "close")})
    return rows.select("ticker", "date", "carried", "open", *DIRECTION_FEATURES).dropna(subset=DIRECTION_FEATURES)


def _latest_macro(candles: DataFrame) -> DataFrame:
    """The last VIX and yield closes up to each date with a daily bar: one row per date, whatever the number of tickers."""
    dates = daily_bars(candles).select("date").distinct()
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return attach_macro(dates, candles).select(F.col("date").alias("previous_date"), *[
        F.last(f"{series}_close", ignorenulls=True).over(so_far).alias(f"{series}_latest") for series in ("vix", "us10y")])


def features_map(names) -> F.Column:
    return F.create_map(*[x for n in names for x in (F.lit(n), F.col(n))])


def evaluation_inputs(candles: DataFrame, model_type: str, start=None, trained_through=None,
                      up=UP, down=DOWN, underlying: str = "XSP") -> DataFrame:
    """A model's evaluation rows: features, label and the option underlying's open and close.

    Both carry the day's VIX and yield opens and closes; the direction set
    is built from two months of warm-up before ``start``.  Only complete rows
    dated after ``trained_through`` and on or after ``start`` are kept.
    """
    if model_type not in MODEL_TYPES:
        raise ValueError(f"model_type must be one of {sorted(MODEL_TYPES)}")
    names, label = MODEL_TYPES[model_type]
    if model_type == "touch":
        base = attach_macro(touch_features(candles, start, up, down), candles)
    else:
        warm = None if start is None else _as_date(start) - _two_months(_as_date(start))
        base = direction_features(candles, warm)
    if start is not None:
        base = base.where(F.col("date") >= F.lit(_as_date(start)))
    if trained_through is not None:
        base = base.where(F.col("date") > F.lit(_as_date(trained_through)))
    under = (daily_bars(candles).where(F.col("ticker") == underlying)
             .select("date", F.col("open").cast("double").alias("option_open_price"),
                     F.col("close").cast("double").alias("option_close_price")))
    df = base.join(F.broadcast(under), "date", "inner")
    context = ["vix_open", "vix_close", "us10y_open", "us10y_close", "option_open_price", "option_close_price"]
    return (df.dropna(subset=[*names, label, *context])
            .select("ticker", "date", features_map(names).alias("features"),
                    F.col(label).cast("int").alias("label"), *context))


def model_data_export(candles: DataFrame, tickers=None, start=None, end=None,
                      up=UP, down=DOWN, warmup_days: int = 30) -> DataFrame:
    """Touch features and labels for a ticker list and date range, with a warm-up.

    Features are computed from ``start - warmup_days``; the result is cut to
    ``[start, end]``, dates rendered as ISO strings and ordered by ticker and date.
    """
    warm = None if start is None else _as_date(start) - dt.timedelta(days=warmup_days)
    df = touch_features(candles, warm, up, down)
    if tickers is not None:
        df = df.where(F.col("ticker").isin(list(tickers)))
    if start is not None:
        df = df.where(F.col("date") >= F.lit(_as_date(start)))
    if end is not None:
        df = df.where(F.col("date") <= F.lit(_as_date(end)))
    return (df.withColumn("date", F.date_format("date", "yyyy-MM-dd"))
            .select("ticker", "date", *TOUCH_FEATURES, TOUCH_LABEL)
            .orderBy("ticker", "date"))


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def _two_months(d: dt.date) -> dt.timedelta:
    """Distance back to the same day two calendar months earlier (clamped to month end)."""
    month = d.month - 2
    year = d.year
    if month <= 0:
        month += 12
        year -= 1
    for day in (d.day, 30, 29, 28):
        try:
            return d - dt.date(year, month, day)
        except ValueError:
            continue
    raise ValueError(d)
