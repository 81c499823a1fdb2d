"""Symbol registry jobs: parse requests, resolve, register and report."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marketframe.operators import symbols as sym
from marketframe.session import run_dir
from marketframe.sources.tables import read_table


def normalize_symbol_requests(spark: SparkSession, root: str) -> DataFrame:
    """Clean upper-case symbols per request."""
    return sym.normalize_symbol_requests(read_table(spark, root, "symbol_requests"))


def resolve_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct requested symbol resolved against built-ins and the asset catalogue."""
    requested = sym.normalize_symbol_requests(read_table(spark, root, "symbol_requests"))
    return sym.resolve_symbols(requested, read_table(spark, root, "assets"))


def _checked(spark: SparkSession, root: str) -> DataFrame:
    return sym.registrable(resolve_symbols(spark, root))


def symbol_load_report(spark: SparkSession, root: str) -> DataFrame:
    """Success count, total and failed symbols of one registration run."""
    return sym.symbol_load_report(_checked(spark, root))


def register_symbols(spark: SparkSession, root: str, as_of=sym.DEFAULT_AS_OF,
                     out_dir: str | None = None) -> DataFrame:
    """Upsert every resolvable requested symbol into the registry and write it with the run report."""
    folder = out_dir or run_dir(spark, "register-symbols")
    checked = _checked(spark, root)
    incoming = checked.where("registered").select("symbol", "name", "sector", "is_active")
    registry = sym.upsert_symbols(read_table(spark, root, "symbols"), incoming, as_of)
    path = os.path.join(folder, "symbols")
    return spark.read.schema(registry.schema).parquet(path)


def find_symbols(spark: SparkSession, root: str, active_only: bool = False, sector=None,
                 created_since=None, text=None) -> DataFrame:
    """Search the registry."""
    return sym.find_symbols(read_table(spark, root, "symbols"), active_only, sector, created_since, text)
