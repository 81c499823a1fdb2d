"""Symbol request parsing, resolution and registry upserts."""

import datetime as dt

from marketframe.operators import symbols as sym
from marketframe.sources.schemas import ASSETS, SYMBOLS


def test_normalize_odd_lists(spark):
    reqs = spark.createDataFrame([(1, " aaa,\tBbb ;ccc\n\naaa ,, "), (2, None), (3, "   ")],
                                 "request_id long, symbols string")
    got = sorted((r.request_id, r.symbol) for r in sym.normalize_symbol_requests(reqs).collect())
    assert got == sorted([(1, "AAA"), (1, "BBB"), (1, ";CCC")])


def test_resolve_and_upsert(spark):
    requested = spark.createDataFrame([("VIX",), ("ABC",), ("NOPE",), ("LONGNAME",)], "symbol string")
    assets = spark.createDataFrame([
        ("abc", "Zeta Corp", "active", "X", True, "us_equity"),
        ("ABC", "Alpha Corp", "active", "X", True, "us_equity"),
        ("ABC", "Alpha Corp", "active", "X", True, "us_equity"),
        ("NOPE", "Gone", "inactive", "X", False, "us_equity"),
        ("LONGNAME", "N" * 120, "active", "X", True, "us_equity"),
    ], ASSETS)
    resolved = {r.requested: r for r in sym.resolve_symbols(requested, assets).collect()}
    assert resolved["VIX"].name == "CBOE Volatility Index" and resolved["VIX"].sector == "Volatility"
    assert resolved["ABC"].symbol == "ABC" and resolved["ABC"].name == "Alpha Corp"
    assert resolved["ABC"].sector == "Unknown" and not resolved["NOPE"].resolved
    checked = sym.registrable(sym.resolve_symbols(requested, assets))
    report = sym.symbol_load_report(checked).first()
    assert report.total == 4 and report.success_count == 2 and report.failed_symbols == ["LONGNAME", "NOPE"]
    created = dt.datetime(2021, 1, 1)
    current = spark.createDataFrame([("ABC", "Old", "Tech", False, created, created),
                                     ("KEEP", "Kept", None, True, created, created)], SYMBOLS)
    incoming = checked.where("registered").select("symbol", "name", "sector", "is_active")
    as_of = dt.datetime(2025, 1, 1)
    reg = {r.symbol: r for r in sym.upsert_symbols(current, incoming, as_of).collect()}
    assert reg["ABC"].created_at == created and reg["ABC"].updated_at == as_of and reg["ABC"].sector == "Unknown"
    assert reg["VIX"].created_at == as_of and reg["KEEP"].updated_at == created


def test_report_on_empty_run(spark):
    empty = spark.createDataFrame([], "requested string, registered boolean")
    r = sym.symbol_load_report(empty).first()
    assert (r.success_count, r.total, r.failed_symbols) == (0, 0, [])


def test_find_symbols_text_ignores_case_and_nulls(spark):
    ts = dt.datetime(2021, 1, 1)
    reg = spark.createDataFrame([("AAA", "Alpha", None, True, ts, ts), ("BBB", None, "Tech", False, ts, ts)], SYMBOLS)
    assert [r.symbol for r in sym.find_symbols(reg, text="ALP").collect()] == ["AAA"]
    assert [r.symbol for r in sym.find_symbols(reg, text="tec").collect()] == ["BBB"]
    assert [r.symbol for r in sym.find_symbols(reg, active_only=True).collect()] == ["AAA"]
    assert [r.symbol for r in sym.find_symbols(reg, text="").collect()] == ["AAA", "BBB"]
