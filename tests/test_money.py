"""Money parsing and formatting against Python's decimal arithmetic."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillbook.functions.money import money_amount, request_amount_cents, request_quantity
from tillbook.operators.ledger import amount_text
from tillbook.schemas import MAX_AMOUNT_CENTS

digits = st.text(alphabet="0123456789", min_size=1, max_size=20)
amounts = st.one_of(
    st.builds(lambda a, b, pad: f"{' ' * pad}{a}.{b}{' ' * pad}", digits, digits,
              st.integers(0, 2)),
    st.builds(lambda a: a, digits),
    st.sampled_from(["", " ", "abc", "1e3", "-5", "1,000", "nan", "inf", ".5", "5.", "0", "0.004",
                     "0.005", "99999999999999.99", "99999999999999.995", "٣"]),
)


def expected_cents(text: str):
    t = text.strip(" ")
    if not t or not all(c in "0123456789." for c in t) or t.count(".") > 1 \
            or t.startswith(".") or t.endswith("."):
        return None
    cents = int((Decimal(t) * 100).quantize(Decimal(1), rounding=ROUND_HALF_UP))
    return cents if 1 <= cents <= MAX_AMOUNT_CENTS else None


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(amounts, min_size=20, max_size=60))
def test_request_amounts_round_half_up_exactly(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["c"] for r in df.select(request_amount_cents(F.col("t"), MAX_AMOUNT_CENTS)
                                     .alias("c")).collect()]
    assert got == [expected_cents(t) for t in texts]


def test_quantities_and_event_amount_text(spark):
    rows = [("7",), (" 12 ",), ("0",), ("-3",), ("2.5",), ("ten",), ("9223372036854775807",),
            ("9223372036854775808",)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string")
           .select(request_quantity(F.col("t"))).collect()]
    assert got == [7, 12, None, None, None, None, 9223372036854775807, None]
    cents = [(20000,), (1050,), (1234,), (1000000000,), (1,)]
    text = [r[0] for r in spark.createDataFrame(cents, "c long")
            .select(amount_text(F.col("c"))).collect()]
    assert text == ["200.0", "10.5", "12.34", "10000000.0", "0.01"]
    amount = [r[0] for r in spark.createDataFrame([("2.345",), ("abc",)], "t string")
              .select(money_amount(F.col("t"))).collect()]
    assert amount == [Decimal("2.35"), None]
