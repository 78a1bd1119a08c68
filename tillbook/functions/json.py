"""Strict reading of JSON objects, with the type that each member had."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_NUMBERS = r"\A(BIGINT|DECIMAL.*|DOUBLE|FLOAT)\z"


def json_object(text: Column, members: list[str]) -> Column:
    """Some members of ``text`` as variants; null unless it is exactly one JSON object.

    The text is read as the first of two elements of an array, so anything after the object gives
    another number of elements or none. Only a text that closes the array itself can pass with more
    than one object in it; such a text is also read as the value of a member, where it cannot.
    Of a repeated member the last counts.
    """
    fields = ", ".join(f"`{m}`: variant" for m in members)
    read = F.from_json(F.concat(F.lit("["), text, F.lit(",{}]")), f"array<struct<{fields}>>", _STRICT)
    alone = F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    is_one = ~F.contains(text, F.lit("]")) | alone
    return F.transform(F.array(read), lambda a: F.when((F.size(a) == 2) & is_one, F.get(a, F.lit(0))))[0]


def string_member(member: Column) -> Column:
    """The text of a JSON string; null for any other value."""
    return F.when(F.schema_of_variant(member) == "STRING", member.cast("string"))


def is_number(member: Column) -> Column:
    return F.schema_of_variant(member).rlike(_NUMBERS)


def text_member(member: Column, name: str, text: Column) -> Column:
    """The text of a JSON string or number; null for any other value.

    A number is taken as written in ``text``, the object that has it as member ``name``: 5.0 and 1.50
    stay, and so do numbers of any length.
    """
    written = F.regexp_extract_all(text, F.lit(rf'"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    same = F.filter(written, lambda number: number.try_cast("double") == member.cast("double"))
    number = F.coalesce(F.get(same, F.size(same) - 1), member.cast("string"))
    return F.when(is_number(member), number).otherwise(string_member(member))


def amount_member(member: Column) -> Column:
    """The text of a JSON string, or of a number by its value, written out in digits: 1e3 gives 1000."""
    digits = F.try_variant_get(member, "$", "decimal(38,20)").cast("string")
    return F.when(is_number(member), digits).otherwise(string_member(member))
