"""Time bounds mean the same in every session time zone."""

import datetime as dt

from marketframe.operators.candles import latest_bars, read_candles
from marketframe.operators.symbols import find_symbols, upsert_symbols


def test_bounds_do_not_depend_on_the_session_zone(spark, data_root):
    candles = spark.read.parquet(f"{data_root}/candles.parquet")
    symbols = spark.read.parquet(f"{data_root}/symbols.parquet")
    noon, results = dt.datetime(2024, 12, 10, 12), []
    incoming = symbols.limit(1)
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            created = upsert_symbols(symbols.limit(0), incoming, noon).first().created_at
            results.append((read_candles(candles, "5min", start=noon).count(), latest_bars(candles, as_of=noon).count(),
                            find_symbols(symbols, created_since=dt.datetime(2024, 1, 1)).count(), created))
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert results[0] == results[1] and results[0][0] > 0 and results[0][3] == noon
