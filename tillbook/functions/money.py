"""Money parsing and rounding: integer cents, half up."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_PATTERN = r"\A[0-9]+(\.[0-9]+)?\z"


def is_money(text: Column) -> Column:
    """Whether a text is digits with an optional point and more digits, of any length."""
    return text.rlike(MONEY_PATTERN)


def to_cents(x: Column) -> Column:
    """Round a double amount to whole cents, half up: ``floor(x * 100 + 0.5)``."""
    return F.floor(x * 100 + 0.5).try_cast("bigint")


def money_cents(text: Column) -> Column:
    """Cents of a plain decimal text (digits, optional point and digits), half up.

    Exact for any length: half-up rounding to two places depends only on the third
    fractional digit.  Returns null when the text is not such a number or its cents do
    not fit in a decimal(38, 0).
    """
    whole = F.regexp_extract(text, r"\A([0-9]+)", 1)
    frac = F.concat(F.regexp_extract(text, r"\.([0-9]+)\z", 1), F.lit("000"))
    part = F.substring(frac, 1, 2).cast("int") + F.when(F.substring(frac, 3, 1) >= F.lit("5"), 1).otherwise(0)
    cents = F.try_add(F.try_multiply(whole.try_cast("decimal(38,0)"), F.lit(100)), part)
    return F.when(is_money(text), cents).try_cast("decimal(38,0)")


def money_amount(text: Column) -> Column:
    """The amount of a plain decimal text rounded half up to cents, as decimal(38, 2)."""
    return (money_cents(text) / 100).try_cast("decimal(38,2)")


def request_amount_cents(text: Column, max_cents: int) -> Column:
    """Cents of a request amount: trimmed digits with optional point and digits.

    Null unless the rounded amount lies between one cent and ``max_cents``.
    """
    t = F.trim(text)
    whole = F.regexp_extract(t, r"^0*([0-9]*)", 1)
    cents = money_cents(t)
    fits = (F.length(whole) <= 16) & cents.between(1, max_cents)
    return F.when(is_money(t) & fits, cents.cast("bigint"))


def request_quantity(text: Column) -> Column:
    """A positive whole quantity (trimmed digits only, 1 to 2^63-1), else null."""
    t = F.trim(text)
    n = F.when(t.rlike(r"\A[0-9]+\z"), t).try_cast("bigint")
    return F.when(n >= 1, n)
