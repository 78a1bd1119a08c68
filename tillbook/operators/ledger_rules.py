"""Transition rules of the account ledger: one ordered fold per user.

This module is shipped to executors by value and depends only on the standard library
and pyarrow.  Money is integer cents; quantities are whole units.

Checks run in order and the first failure is the status; a refused request changes
nothing.  ``amount`` is the cash amount, ``value`` the trade value at the request date.
"""

from __future__ import annotations

import json


class AccountState:
    """State of one user: the live account (if any), its cash and its positions."""

    __slots__ = ("live", "name", "account_seq", "cash", "positions", "last_seq")

    def __init__(self):
        self.live = False
        self.name = None
        self.account_seq = None
        self.cash = None          # None until the first deposit of the account's life
        self.positions = {}       # asset_name -> [units, cost_cents]
        self.last_seq = None

    def to_json(self) -> str:
        return json.dumps([self.live, self.name, self.account_seq, self.cash,
                           self.positions, self.last_seq])

    @classmethod
    def from_json(cls, text: str) -> "AccountState":
        s = cls()
        (s.live, s.name, s.account_seq, s.cash, s.positions, s.last_seq) = json.loads(text)
        return s


def apply_request(s: AccountState, seq, action, full_name, asset, amount, number_of, value,
                  priceable=True, opening=None):
    """Apply one valid, stateful request to ``s`` and return its status.

    ``priceable`` is false for a purchase of an asset that is not in the catalogue or
    has no rate; ``value`` is null for it, and also for a trade too large for cents.
    ``opening`` is the cash a new account starts with (none by default: no cash lot).
    """
    if action == "open_account":
        if s.live:
            return "account_exists"
        s.live, s.name, s.account_seq, s.cash, s.positions = True, full_name, seq, opening, {}
        return "ok"
    if not s.live:
        return "no_account"
    if action == "delete_account":
        if full_name != s.name:
            return "name_mismatch"
        s.live, s.name, s.cash, s.positions = False, None, None, {}
        return "ok"
    if action == "deposit":
        s.cash = (s.cash or 0) + amount
        return "ok"
    if action == "withdraw":
        if s.cash is None:
            return "no_cash"
        if s.cash <= amount:
            return "overdraft"
        s.cash -= amount
        return "ok"
    if action == "buy_asset":
        if s.cash is None:
            return "no_cash"
        if not priceable:
            return "unknown_asset"
        if value is None or s.cash < value:
            return "insufficient_cash"
        s.cash -= value
        pos = s.positions.setdefault(asset, [0, 0])
        pos[0] += number_of
        pos[1] += value
        return "ok"
    if action == "sell_asset":
        pos = s.positions.get(asset)
        units = pos[0] if pos else 0
        if units < number_of or value is None:
            return "insufficient_units"
        relieved = (2 * pos[1] * number_of + units) // (2 * units)
        pos[1] -= relieved
        pos[0] -= number_of
        s.cash = (s.cash or 0) + value
        return "ok"
    if action == "return_account_info":
        return "ok"
    return "invalid_request"


#: Action of a row that brings back a saved holding. Such rows have no seq and come before a user's requests.
SAVED = "saved"


def restore(s: AccountState, full_name, asset, units, cost, account_seq):
    """Take over one saved holding. Every live account has one of cash: its cents, or null before any deposit."""
    if asset == "cash":
        s.live, s.name, s.account_seq, s.cash = True, full_name, account_seq, units
    else:
        s.positions[asset] = [units, cost]


OUTPUT_FIELDS = ["status", "account_seq", "amount_cents", "cash_after_cents", "units_after",
                 "cost_after_cents"]


def outcome(s: AccountState, status, action, asset, amount, value, opened_seq):
    """Journal fields after a request: account, money moved and balances after it."""
    acct = s.account_seq if s.live else opened_seq
    moved = amount if action in ("deposit", "withdraw") else (
        value if action in ("buy_asset", "sell_asset") else None)
    units = cost = None
    if s.live and action in ("buy_asset", "sell_asset"):
        pos = s.positions.get(asset)
        units, cost = (pos[0], pos[1]) if pos else (0, 0)
    return [status, acct, moved, s.cash if s.live else None, units, cost]


def step(s: AccountState, seq, action, full_name, asset, amount, number_of, value,
         priceable=True, opening=None):
    """Apply a request and return its journal fields."""
    before = s.account_seq if s.live else None
    status = apply_request(s, seq, action, full_name, asset, amount, number_of, value, priceable,
                           opening)
    return outcome(s, status, action, asset, amount, value, before)


def fold_arrow_batches(batches):
    """``mapInArrow`` body over rows sorted by (``_route``, seq) within a partition.

    ``_route`` is the user for rows that need state and a per-seq key for the rest;
    ``_pre`` holds the status of rows decided without state.  Copies of one seq are
    adjacent after the sort and only the first is kept.  State is carried across
    batches, so a user's requests may span any number of them and are never gathered in
    memory.  Saved holdings set the state that a user starts with and give no row.
    """
    import pyarrow as pa

    current = object()
    state = None
    last_seq = None
    names = ("_route", "_pre", "seq", "action", "full_name", "asset_name", "amount_cents",
             "number_of", "value_cents", "priceable", "_opening", "account_seq")
    for batch in batches:
        cols = {n: batch.column(batch.schema.get_field_index(n)).to_pylist() for n in names}
        keep_rows = []
        out = [[] for _ in OUTPUT_FIELDS]
        for i in range(batch.num_rows):
            route, seq = cols["_route"][i], cols["seq"][i]
            pre, action = cols["_pre"][i], cols["action"][i]
            if route != current:
                current, state, last_seq = route, AccountState(), object()
            if action == SAVED:
                restore(state, cols["full_name"][i], cols["asset_name"][i], cols["number_of"][i],
                        cols["value_cents"][i], cols["account_seq"][i])
                continue
            if seq == last_seq:
                continue
            last_seq = seq
            keep_rows.append(i)
            if pre is not None and pre != "needs_state":
                amount = cols["amount_cents"][i] if action in ("deposit", "withdraw") else None
                fields = [pre, None, amount, None, None, None]
            else:
                fields = step(state, seq, action, cols["full_name"][i], cols["asset_name"][i],
                              cols["amount_cents"][i], cols["number_of"][i],
                              cols["value_cents"][i], cols["priceable"][i] is not False,
                              cols["_opening"][i])
            for j, v in enumerate(fields):
                out[j].append(v)
        if len(keep_rows) < batch.num_rows:
            batch = batch.take(pa.array(keep_rows, pa.int64()))
        keep = [n for n in batch.schema.names if n not in OUTPUT_FIELDS]
        arrays = [batch.column(batch.schema.get_field_index(n)) for n in keep]
        arrays += [pa.array(out[0], pa.string())] + [pa.array(c, pa.int64()) for c in out[1:]]
        yield pa.RecordBatch.from_arrays(arrays, names=keep + OUTPUT_FIELDS)


def update_lots(lots, s: AccountState, action, asset, number_of):
    """Keep an account's lots (asset -> units -> number of such lots) after an accepted request."""
    if action in ("open_account", "delete_account"):
        lots.clear()
    elif action == "buy_asset":
        own = lots.setdefault(asset, {})
        own[number_of] = own.get(number_of, 0) + 1
    elif action == "sell_asset":
        lots[asset] = {s.positions[asset][0]: 1}


def lot_rows(lots):
    return [{"asset_name": a, "number_of": units, "n": n} for a, own in lots.items() for units, n in own.items()]


ANSWER_FIELDS = ["seq", "ts", "user_id", "found", "cash_cents", "position_cost_cents", "lots"]


def answer_arrow_batches(batches):
    """``mapInArrow`` body: what each account inquiry finds, over the rows that ``fold_arrow_batches`` takes.

    ``lots`` has the account's lots beside cash as (asset, units, number of such lots). An account that
    only ever buys holds as many lots as purchases, but few different ones.
    """
    import pyarrow as pa

    lot_type = pa.list_(pa.struct([("asset_name", pa.string()), ("number_of", pa.int64()), ("n", pa.int64())]))
    types = [pa.int64(), None, pa.string(), pa.bool_(), pa.int64(), pa.int64(), lot_type]
    names = ("_route", "seq", "action", "full_name", "asset_name", "amount_cents", "number_of", "value_cents",
             "priceable", "_opening", "user_id", "ts")
    current, state, lots, last_seq = object(), None, None, None
    for batch in batches:
        cols = {n: batch.column(batch.schema.get_field_index(n)) for n in names}
        types[1] = cols["ts"].type
        columns = [cols[n].to_pylist() for n in names]
        answers = []
        for route, seq, action, name, asset, amount, number_of, value, priceable, opening, user, ts in zip(*columns):
            if route != current:
                current, state, lots, last_seq = route, AccountState(), {}, None
            elif seq == last_seq:
                continue
            last_seq = seq
            status = apply_request(state, seq, action, name, asset, amount, number_of, value, priceable is not False, opening)
            if action == "return_account_info":
                found = status == "ok"
                held = lot_rows(lots)
                cost = sum(cost for _, cost in state.positions.values())
                answers.append((seq, ts, user, found, *((state.cash, cost, held) if found else (None, None, None))))
            elif status == "ok":
                update_lots(lots, state, action, asset, number_of)
        by_column = zip(*answers) if answers else [[]] * len(ANSWER_FIELDS)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(values), kind) for values, kind in zip(by_column, types)], names=ANSWER_FIELDS)


def close_arrow_batches(batches):
    """``mapInArrow`` body: what users hold after their last request, and what came and went since the saved state.

    Takes the rows that ``fold_arrow_batches`` takes. Gives a row per user and asset that was held, moved or is
    held now, and one of cash for every live account. ``account_seq`` is null where no account is live.
    """
    import pyarrow as pa

    names = ("_route", "seq", "action", "full_name", "asset_name", "amount_cents", "number_of", "value_cents",
             "priceable", "_opening", "user_id", "account_seq")
    fields = ["user_id", "account_seq", "full_name", "asset_name", "opening_units", "units_in", "units_out",
              "units_dropped", "units", "cost_cents"]
    texts = {"user_id", "full_name", "asset_name"}
    schema = pa.schema([(f, pa.string() if f in texts else pa.int64()) for f in fields])

    def holdings(owner, s, moved):
        held = {a: tuple(position) for a, position in s.positions.items()}
        if s.live:
            held["cash"] = (s.cash, s.cash)
        return [(owner, s.account_seq if s.live else None, s.name, a, *moved.get(a, (0, 0, 0, 0)), *held.get(a, (0, 0)))
                for a in {**moved, **held}]

    def batch_of(rows):
        return pa.RecordBatch.from_arrays(
            [pa.array([row[i] for row in rows], field.type) for i, field in enumerate(schema)], schema=schema)

    current, owner, state, moved, last_seq = object(), None, AccountState(), {}, None
    for batch in batches:
        columns = [batch.column(batch.schema.get_field_index(n)).to_pylist() for n in names]
        rows = []
        for route, seq, action, name, asset, amount, number_of, value, priceable, opening, user, account in zip(*columns):
            if route != current:
                rows += holdings(owner, state, moved)
                current, owner, state, moved, last_seq = route, user, AccountState(), {}, object()
            if action == SAVED:
                restore(state, name, asset, number_of, value, account)
                moved[asset] = [number_of or 0, 0, 0, 0]
                continue
            if seq == last_seq:
                continue
            last_seq = seq
            held = {"cash": (state.cash or 0, 0), **state.positions} if action == "delete_account" else {}
            status = apply_request(state, seq, action, name, asset, amount, number_of, value, priceable is not False, opening)
            if status == "ok":
                for a, column, units in movements(action, asset, amount, number_of, value, held):
                    moved.setdefault(a, [0, 0, 0, 0])[column] += units
        yield batch_of(rows)
    yield batch_of(holdings(owner, state, moved))


def movements(action, asset, amount, number_of, value, held):
    """What an accepted request moved: (asset, 1 for in, 2 for out or 3 for dropped, units)."""
    if action == "deposit":
        return [("cash", 1, amount)]
    if action == "withdraw":
        return [("cash", 2, amount)]
    if action == "buy_asset":
        return [("cash", 2, value), (asset, 1, number_of)]
    if action == "sell_asset":
        return [("cash", 1, value), (asset, 2, number_of)]
    if action == "delete_account":
        return [(a, 3, units) for a, (units, _) in held.items()]
    return []


def worth_arrow_batches(batches):
    """``mapInArrow`` body: what accounts held just before each accepted deposit or withdrawal, and at the end.

    Takes the rows that ``fold_arrow_batches`` takes. ``moved_cents`` is the deposit, or the withdrawal as a
    negative number; it, ``seq`` and ``ts`` are null in the row of a live account at the end. ``cash_cents`` is null
    before the first deposit, and ``traded`` says whether the account has traded until then.
    """
    import pyarrow as pa

    lot_type = pa.list_(pa.struct([("asset_name", pa.string()), ("number_of", pa.int64()), ("n", pa.int64())]))
    names = ("_route", "seq", "action", "full_name", "asset_name", "amount_cents", "number_of", "value_cents",
             "priceable", "_opening", "user_id", "ts")
    fields = ["user_id", "account_seq", "seq", "ts", "moved_cents", "cash_cents", "traded", "lots"]
    types = [pa.string(), pa.int64(), pa.int64(), pa.timestamp("us"), pa.int64(), pa.int64(), pa.bool_(), lot_type]

    def batch_of(rows):
        return pa.RecordBatch.from_arrays(
            [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(types)], names=fields)

    def at_end(owner, s, lots):
        return [(owner, s.account_seq, None, None, None, s.cash, bool(lots), lot_rows(lots))] if s.live else []

    current, owner, state, lots, last_seq = object(), None, AccountState(), {}, None
    for batch in batches:
        columns = [batch.column(batch.schema.get_field_index(n)).to_pylist() for n in names]
        rows = []
        for route, seq, action, name, asset, amount, number_of, value, priceable, opening, user, ts in zip(*columns):
            if route != current:
                rows += at_end(owner, state, lots)
                current, owner, state, lots, last_seq = route, user, AccountState(), {}, object()
            if seq == last_seq:
                continue
            last_seq = seq
            cash = state.cash
            status = apply_request(state, seq, action, name, asset, amount, number_of, value, priceable is not False, opening)
            if status != "ok":
                continue
            if action in ("deposit", "withdraw"):
                held = [{"asset_name": a, "number_of": units, "n": 1} for a, (units, _) in state.positions.items()]
                moved = amount if action == "deposit" else -amount
                rows.append((user, state.account_seq, seq, ts, moved, cash, bool(lots), held))
            update_lots(lots, state, action, asset, number_of)
        yield batch_of(rows)
    yield batch_of(at_end(owner, state, lots))
