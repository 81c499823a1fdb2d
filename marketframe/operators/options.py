"""Option chains, contract selection, returns, sizing and signal gating.

Chains are synthesized, not quoted: every market row expands into 43 call
and 43 put strikes priced by Black-Scholes with a 5% spread.  Selection
runs as one aggregation per market row and side; the chain rows of one
market row are produced together in one task, so the map-side partial
aggregation shrinks them to one row per side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.functions.pricing import with_black_scholes

ONE_DAY = 1.0 / 252.0
SPREAD = 1.05
STRIKES_BELOW, STRIKES_ABOVE = 22, 20       # calls: floor(S) - 22 ... floor(S) + 20
MIN_PREMIUM = 3.00
DEFAULT_CAP = 10.0
MAX_BREAKEVEN_RATIO = 0.15
OFFSET = 6
DEFAULT_RISK = 0.25
CONTRACT_SIZE = 100
SMALL_ACCOUNT = 5000


def atm_contracts(market: DataFrame, keys=("request_id",), years: float = ONE_DAY) -> DataFrame:
    """Call and put values at the strike nearest spot (rounded half to even)."""
    df = market.select(*keys, "spot", "vix", "us10y", F.bround(F.col("spot"), 0).alias("strike"))
    args = (F.col("spot"), F.col("strike"), F.lit(years), F.col("vix") / 100.0, F.col("us10y") / 100.0)
    df = with_black_scholes(df, "call_price", F.lit("call"), *args)
    df = with_black_scholes(df, "put_price", F.lit("put"), *args)
    return df.select(*keys, "strike", "call_price", "put_price")


def option_chain(market: DataFrame, keys=("request_id",), years: float = ONE_DAY,
                 spot: str = "spot", vix: str = "vix", rate: str = "us10y",
                 carry=()) -> DataFrame:
    """Expand each market row into its synthetic one-day chain.

    Calls at ``floor(S) - 22 .. floor(S) + 20`` and puts at
    ``ceil(S) - 20 .. ceil(S) + 22``; sigma is VIX / 100 and r the yield / 100.
    ``premium = round(1.05 * price, 2)`` half to even.  Rows without a
    positive VIX or with a NULL yield give no chain.  ``carry`` columns are
    kept on every chain row.
    """
    m = market.where((F.col(vix) > 0) & F.col(rate).isNotNull())
    offsets = F.sequence(F.lit(-STRIKES_BELOW), F.lit(STRIKES_ABOVE))
    sides = F.array(F.struct(F.lit("call").alias("option_type"), F.floor(F.col(spot)).alias("base")),
                    F.struct(F.lit("put").alias("option_type"),
                             (F.ceil(F.col(spot)) + (STRIKES_BELOW - STRIKES_ABOVE)).alias("base")))
    rows = (m.select(*keys, *carry, F.col(spot).alias("_s"), F.col(vix).alias("_v"), F.col(rate).alias("_r"),
                     F.explode(sides).alias("_side"))
             .select(*keys, *carry, "_s", "_v", "_r", F.col("_side.option_type").alias("option_type"),
                     F.col("_side.base").alias("_base"), F.explode(offsets).alias("_off"))
             .withColumn("strike", (F.col("_base") + F.col("_off")).cast("double"))
             .drop("_base", "_off"))
    rows = with_black_scholes(rows, "price", F.col("option_type"), F.col("_s"), F.col("strike"),
                              F.lit(years), F.col("_v") / 100.0, F.col("_r") / 100.0)
    return (rows.withColumn("premium", F.bround(F.col("price") * SPREAD, 2))
            .drop("_v", "_r")
            .withColumnRenamed("_s", "spot"))


def cap_column(max_premium: Column) -> Column:
    """Premium cap: NULL means the default 10, 0 means no cap."""
    return (F.when(max_premium.isNull(), F.lit(DEFAULT_CAP))
            .when(max_premium == 0, F.lit(float("inf")))
            .otherwise(max_premium))


def breakeven(option_type: Column, strike: Column, premium: Column) -> Column:
    return F.when(option_type == "call", strike + premium).otherwise(strike - premium)


def eligible(chain: DataFrame, cap: Column) -> Column:
    """Strictly in the money, ``3 <= premium <= cap`` and breakeven within 15% of the premium."""
    t, k, p, s = F.col("option_type"), F.col("strike"), F.col("premium"), F.col("spot")
    itm = F.when(t == "call", k < s).otherwise(k > s)
    return (itm & (p >= MIN_PREMIUM) & (p <= cap)
            & (F.try_divide(F.abs(breakeven(t, k, p) - s), p) <= MAX_BREAKEVEN_RATIO))


def _best_pick(chain: DataFrame, cap: Column) -> Column:
    pick = F.struct(F.col("strike"), F.col("premium"))
    return F.min_by(F.when(eligible(chain, cap), pick), F.when(eligible(chain, cap), F.abs(F.col("strike") - F.col("spot"))))


def _reason(option_type: Column, strike: Column, premium: Column, spot: Column) -> Column:
    be = breakeven(option_type, strike, premium)
    return F.format_string("%s %.0f at %.2f: nearest eligible in-the-money strike to spot %.2f, breakeven %.2f",
                           option_type, strike, premium, spot, be)


def best_contract(chain: DataFrame, keys=("request_id",), cap: Column | None = None) -> DataFrame:
    """Per market row and side, the eligible strike nearest spot (not the best ratio).

    ``chain`` carries ``spot`` and, unless ``cap`` is given, ``max_premium``.
    """
    cap = cap if cap is not None else cap_column(F.col("max_premium"))
    best = (chain.groupBy(*keys, "option_type", "spot")
            .agg(_best_pick(chain, cap).alias("_b"))
            .where(F.col("_b").isNotNull()))
    t, k, p = F.col("option_type"), F.col("_b.strike"), F.col("_b.premium")
    return best.select(*keys, "option_type", k.alias("strike"), p.alias("premium"),
                       breakeven(t, k, p).alias("breakeven"),
                       _reason(t, k, p, F.col("spot")).alias("reason"))


def offset_target(option_type: Column, spot: Column, offset: float = OFFSET) -> Column:
    """Strike ``offset`` dollars in the money, rounded half to even."""
    return F.when(option_type == "call", F.bround(spot - offset, 0)).otherwise(F.bround(spot + offset, 0))


def offset_contract(chain: DataFrame, keys=("request_id",), offset: float = OFFSET,
                    cap: Column | None = None) -> DataFrame:
    """Per market row and side, the strike ``offset`` in the money, else the nearest eligible one."""
    cap = cap if cap is not None else cap_column(F.col("max_premium"))
    target = offset_target(F.col("option_type"), F.col("spot"), offset)
    exact_hit = F.first(F.when(F.col("strike") == target, F.struct("strike", "premium")), ignorenulls=True)
    picked = (chain.groupBy(*keys, "option_type", "spot")
              .agg(exact_hit.alias("_o"), _best_pick(chain, cap).alias("_b")))
    choice = F.coalesce(F.col("_o"), F.col("_b"))
    return (picked.where(choice.isNotNull())
            .select(*keys, "option_type", choice["strike"].alias("strike"), choice["premium"].alias("premium"),
                    F.when(F.col("_o").isNotNull(), "offset").otherwise("fallback").alias("source")))


def intrinsic_value(option_type: Column, strike: Column, spot: Column) -> Column:
    """Value with no time left: ``max(0, S - K)`` for calls, ``max(0, K - S)`` for puts."""
    return F.when(option_type == "call", F.greatest(F.lit(0.0), spot - strike)).otherwise(
        F.greatest(F.lit(0.0), strike - spot))


def contract_returns(positions: DataFrame, keys=("request_id",), remaining_years: float = 0.0) -> DataFrame:
    """``exit_value / premium - 1`` per held contract.

    ``positions`` has ``option_type, strike, premium, exit_spot`` and, when
    time remains, ``vix`` and ``us10y`` in percent.
    """
    if remaining_years > 0:
        valued = with_black_scholes(positions, "exit_value", F.col("option_type"), F.col("exit_spot"),
                                    F.col("strike"), F.lit(remaining_years), F.col("vix") / 100.0,
                                    F.col("us10y") / 100.0)
    else:
        valued = positions.withColumn("exit_value", intrinsic_value(F.col("option_type"), F.col("strike"),
                                                                    F.col("exit_spot")))
    return (valued
            .select(*keys, "option_type", "strike", "premium", "exit_value",
                    (F.try_divide(F.col("exit_value"), F.col("premium")) - 1.0).alias("return")))


def risk_share(confidence: Column | None = None, scale_by_confidence: bool = False) -> Column:
    """Share of the balance at risk: 0.25, or 0.10 to 0.25 linearly over confidence 0.55 to 0.90."""
    if not scale_by_confidence or confidence is None:
        return F.lit(DEFAULT_RISK)
    raw = 0.10 + 0.15 * (confidence - 0.55) / 0.35
    return F.when(raw.isNotNull(), F.least(F.lit(0.25), F.greatest(F.lit(0.10), raw)))


def contracts_for(balance: Column, premium: Column, risk: Column) -> Column:
    """At least one contract: ``max(1, floor(balance * risk / (100 * premium)))``."""
    cost = premium * CONTRACT_SIZE
    n = F.floor(F.try_divide(balance * risk, cost))
    return F.greatest(F.lit(1), F.coalesce(n, F.lit(1))).cast("long")


def size_positions(trades: DataFrame, keys=("request_id", "option_type"),
                   balances=(1000.0, 4000.0, 10000.0, 25000.0), scale_by_confidence: bool = False,
                   confidence: str = "confidence") -> DataFrame:
    """Size each trade for each account balance; ``position_size = contracts * 100 * premium``."""
    conf = F.col(confidence) if scale_by_confidence else None
    df = trades.withColumn("balance", F.explode(F.array(*[F.lit(float(b)) for b in balances])))
    n = contracts_for(F.col("balance"), F.col("premium"), risk_share(conf, scale_by_confidence))
    return (df.withColumn("contracts", n)
            .select(*keys, "balance", "contracts",
                    (F.col("contracts") * F.col("premium") * CONTRACT_SIZE).alias("position_size")))


def strong_signal(direction: Column, p: Column) -> Column:
    return ((direction == "UP") & (p > 0.55)) | ((direction == "DOWN") & (p < 0.45))


def tradable_signal(direction: Column, p: Column, balance: Column) -> Column:
    """Small accounts (under 5,000) trade only at p >= 0.55 up or p <= 0.45 down."""
    small_ok = ((direction == "UP") & (p >= 0.55)) | ((direction == "DOWN") & (p <= 0.45))
    return F.when(balance < SMALL_ACCOUNT, small_ok).otherwise(F.lit(True))


def gate_signals(signals: DataFrame, keys=("ticker", "date"), balances=(1000.0, 10000.0)) -> DataFrame:
    """Mark each binary signal strong or not, and tradable per account balance."""
    direction = F.when(F.col("p") > 0.5, "UP").otherwise("DOWN")
    df = (signals.withColumn("direction", direction)
          .withColumn("balance", F.explode(F.array(*[F.lit(float(b)) for b in balances]))))
    return df.select(*keys, "balance", "p", "direction",
                     strong_signal(F.col("direction"), F.col("p")).alias("strong"),
                     tradable_signal(F.col("direction"), F.col("p"), F.col("balance")).alias("tradable"))
