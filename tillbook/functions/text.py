"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LAST_SPACE = r"(?s)^(.*) (.*)$"


def before_last_space(text: Column) -> Column:
    """Text before the last space; '' without a space, null for null."""
    return F.regexp_extract(text, _LAST_SPACE, 1)


def after_last_space(text: Column) -> Column:
    """Text after the last space; '' without a space, null for null."""
    return F.regexp_extract(text, _LAST_SPACE, 2)


def has_space(text: Column) -> Column:
    return F.instr(text, " ") > 0
