"""Asset pricing: continuously compounded growth from a catalogue price."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.schemas import ANNUAL_RATES, DAYS_PER_YEAR


def annual_rate(asset_type: Column) -> Column:
    """Rate of an asset type, compared exactly; null for types without a rate."""
    expr = None
    for kind, rate in ANNUAL_RATES.items():
        cond = asset_type == F.lit(kind)
        expr = F.when(cond, F.lit(rate)) if expr is None else expr.when(cond, F.lit(rate))
    return expr


def compound(price: Column, rate: Column, days: Column) -> Column:
    """``price * exp(rate * days / 365)``, with 365 days in leap years too."""
    return price * F.exp(rate * (days.cast("double") / DAYS_PER_YEAR))


def price_on(price: Column, asset_type: Column, as_of: Column, day: Column) -> Column:
    """Unit price on ``day`` of an asset quoted at ``price`` on ``as_of``."""
    return compound(price, annual_rate(asset_type), F.datediff(day, as_of))
