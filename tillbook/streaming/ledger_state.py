"""Per-user state of the streaming ledger: requests wait until no earlier one can come, then apply in order.

Shipped to executors by value, with the rules of ``ledger_rules``.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

from pyspark.sql import Row
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tillbook.operators.ledger_rules import OUTPUT_FIELDS, AccountState, step

#: What the rules read of a request, and what the journal keeps of it (headers as JSON text).
REQUEST_FIELDS = ["seq", "micros", "headers", "action", "full_name", "asset_name", "amount_cents", "number_of",
                  "value_cents", "priceable", "opening"]
_KEPT_FIELDS = ["seq", "micros", "headers", "action", "full_name", "asset_name", "number_of"]
STATE_JOURNAL_SCHEMA = (
    "user_id string, seq bigint, micros bigint, headers string, action string, full_name string, "
    "asset_name string, number_of bigint, status string, account_seq bigint, amount_cents bigint, "
    "cash_after_cents bigint, units_after bigint, cost_after_cents bigint")


class LedgerProcessor(StatefulProcessor):
    """Applies each user's requests in seq order, each once the watermark has passed its time.

    A seq below the last one applied came later than the allowed delay: it is ``stale_request`` and changes
    nothing. A copy of a request that waits, or was applied within the delay, is dropped.
    """

    def __init__(self, delay_seconds: int):
        self.delay = delay_seconds * 1_000_000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        # The account, and [seq, time] of the requests applied within the delay.
        self.account = handle.getValueState("account", "account string, recent string")
        self.waiting = handle.getListState("waiting", "request string")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        if key[0] is None:  # a tick of the clock
            return
        account, recent = self._load()
        applied = {seq for seq, _ in recent}
        new = []
        for row in rows:
            request = [row[name] for name in REQUEST_FIELDS]
            if account.last_seq is None or row["seq"] > account.last_seq:
                new.append(request)
            elif row["seq"] not in applied:
                yield self._outcome(key, request, ["stale_request", None, None, None, None, None])
        if new:
            self.waiting.appendList([(json.dumps(request),) for request in new])
            self._wake(new)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        passed = timerValues.getCurrentWatermarkInMs() * 1000
        held = [json.loads(request) for (request,) in self.waiting.get()]
        due = sorted((r for r in held if r[1] <= passed), key=lambda r: r[0])
        if not due:
            return
        left = [r for r in held if r[1] > passed]
        if left:
            self.waiting.put([(json.dumps(r),) for r in left])
            self._wake(left)
        else:
            self.waiting.clear()
        account, recent = self._load()
        for request in due:
            seq, micros, _, *fields = request
            if account.last_seq is not None and seq <= account.last_seq:
                continue  # another copy
            outcome = step(account, seq, *fields[:-2], fields[-2] is not False, fields[-1])
            account.last_seq = seq
            recent.append((seq, micros))
            yield self._outcome(key, request, outcome)
        recent = [(seq, micros) for seq, micros in recent if micros > passed - self.delay]
        self.account.update((account.to_json(), json.dumps(recent)))

    def close(self) -> None:
        pass

    def _wake(self, requests: list) -> None:
        """Come back when the watermark has passed the earliest of some waiting requests."""
        self.handle.registerTimer(min(micros for _, micros, *_ in requests) // 1000 + 1)

    def _load(self) -> tuple[AccountState, list]:
        if not self.account.exists():
            return AccountState(), []
        account, recent = self.account.get()
        return AccountState.from_json(account), json.loads(recent)

    @staticmethod
    def _outcome(key, request: list, outcome: list) -> Row:
        own = dict(zip(REQUEST_FIELDS, request, strict=True))
        return Row(user_id=key[0], **{name: own[name] for name in _KEPT_FIELDS}, **dict(zip(OUTPUT_FIELDS, outcome, strict=True)))
