"""Row preparation around feature tables: completeness, live opens, carried rows, edge rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def complete_rows(df: DataFrame, cols) -> DataFrame:
    """Coerce ``cols`` to numbers and drop rows missing any of them; an absent column is an error."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    return df.withColumns({c: F.col(c).try_cast("double") for c in cols}).dropna(subset=list(cols))


def _override_map(overrides: DataFrame | None) -> DataFrame | None:
    if overrides is None:
        return None
    return overrides.select("ticker", F.col("price").cast("double").alias("_override"))


def fill_open(daily: DataFrame, overrides: DataFrame | None) -> DataFrame:
    """On each ticker's last row only, use the live price when the open is 0 or missing.

    ``overrides`` has ``ticker, price`` (one row per ticker).  Other rows and valid opens are untouched.
    """
    if overrides is None:
        return daily
    last = F.max("date").over(Window.partitionBy("ticker"))
    df = daily.join(_override_map(overrides), "ticker", "left")
    bad = F.col("open").isNull() | (F.col("open") == 0)
    fixed = F.when((F.col("date") == last) & bad & F.col("_override").isNotNull(),
                   F.col("_override").cast(daily.schema["open"].dataType)).otherwise(F.col("open"))
    return df.withColumn("open", fixed).drop("_override")


def carry_forward(features: DataFrame, as_of, overrides: DataFrame | None = None,
                  macro_pairs=(("vix_open", "vix_close"), ("us10y_open", "us10y_close"))) -> DataFrame:
    """Make sure every ticker has a row dated ``as_of``.

    A ticker without one gets a copy of its latest row (indicators included)
    dated ``as_of``, whose open is the override or the latest close and whose
    macro opens are the latest macro closes.  An existing ``as_of`` row takes
    the override, else its own non-zero open, else the previous close, and a
    missing macro open becomes that series' latest close before. Rows dated
    after ``as_of`` never matter.
    """
    as_of_col = F.lit(as_of).cast("date")
    ov = _override_map(overrides)
    cols = features.columns
    latest = features.where(F.col("date") <= as_of_col).groupBy("ticker").agg(F.max_by(F.struct(*cols), "date").alias("_r")).select("_r.*")
    has_today = features.where(F.col("date") == as_of_col).select("ticker")
    copies = (latest.join(has_today, "ticker", "left_anti").withColumn("_prev_close", F.col("close"))
              .withColumn("_copy", F.lit(True)))
    for open_col, close_col in macro_pairs:
        if open_col in cols and close_col in cols:
            copies = copies.withColumn(open_col, F.col(close_col))
    copies = copies.withColumn("date", as_of_col)
    w = Window.partitionBy("ticker").orderBy("date")
    existing = features.withColumn("_prev_close", F.lag("close").over(w)).withColumn("_copy", F.lit(False))
    for open_col, close_col in macro_pairs:
        if open_col in cols and close_col in cols:
            previous = F.last(close_col, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
            existing = existing.withColumn(open_col, F.when(
                (F.col("date") == as_of_col) & F.col(open_col).isNull(), previous).otherwise(F.col(open_col)))
    both = existing.unionByName(copies.select(*existing.columns))
    if ov is not None:
        both = both.join(ov, "ticker", "left")
    else:
        both = both.withColumn("_override", F.lit(None).cast("double"))
    own = F.when(~F.col("_copy") & (F.col("open") != 0), F.col("open"))
    is_copy_or_today = F.col("date") == as_of_col
    new_open = F.coalesce(F.col("_override").cast(features.schema["open"].dataType), own,
                          F.col("_prev_close").cast(features.schema["open"].dataType))
    return (both.withColumn("open", F.when(is_copy_or_today, new_open).otherwise(F.col("open")))
            .select(*cols))


def edge_rows(df: DataFrame, order: str, n: int, keys=(), last: bool = False) -> DataFrame:
    """First (or last) ``n`` rows in ``order`` per key, or overall when no keys are given.

    Per key this is a rank filter, which Spark plans as a group limit before
    the shuffle; without keys it is a top-``n`` that never sorts the whole
    table.
    """
    ordering = F.col(order).desc() if last else F.col(order).asc()
    if not keys:
        return df.orderBy(ordering).limit(n)
    w = Window.partitionBy(*keys).orderBy(ordering)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")
