"""Decoding of log records: JSON members, routes and landed columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.json import string_member, text_member
from tillbook.schemas import ROUTES, WIRE_HEADERS

# Members an event may have; header members keep their wire names.
EVENT_MEMBERS = ["event_type", "description", *WIRE_HEADERS]


def value_text(value: Column) -> Column:
    """The record value read as UTF-8 text."""
    return value.cast("string")


def event_members(event: Column, members: list[str], text: Column) -> Column:
    """Members of ``event``, parsed from ``text``, as text: strings, and Content-Length also from a number."""
    return F.struct(*[
        (text_member(event[m], m, text) if m == "Content-Length" else string_member(event[m])).alias(m)
        for m in members])


def route_of(event_type: Column) -> Column:
    """Name of the landed table that takes ``event_type`` (case-sensitive), else null."""
    expr = None
    for name, _, types in ROUTES:
        cond = event_type.isin(types)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def activity_bucket(event_type: Column) -> Column:
    """Landed table of an event type, or ``other`` for anything unrouted or null."""
    return F.coalesce(route_of(event_type), F.lit("other"))


def whole_int(text: Column) -> Column:
    """A whole number in int range, written as digits with an optional minus; else null."""
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text).try_cast("int")
