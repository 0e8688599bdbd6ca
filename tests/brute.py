"""Plain-Python versions of the jobs, run load by load on small inputs."""

from __future__ import annotations

import datetime as dt
import decimal
import hashlib
from collections import defaultdict


def md5_key(customer, day: dt.date) -> str:
    text = f"{'_null_' if customer is None else customer}-{day.isoformat()}"
    return hashlib.md5(text.encode()).hexdigest()


_REST = ("customer", "store_id", "ordered_at", "subtotal", "tax_paid", "order_total", "status", "payment_method")


def _sort_key(r: dict, cols=_REST) -> tuple:
    # NULL first, then the value: the order the library uses to break ties
    return tuple((r[c] is not None, r[c] if r[c] is not None else 0) for c in cols)


def _break_ties(rows: list[dict]) -> list[dict]:
    """Keep one row per (id, updated_at, loaded_at): the first by the other columns."""
    best: dict[tuple, dict] = {}
    for r in rows:
        k = (r["id"], r["updated_at"], r["loaded_at"])
        if k not in best or _sort_key(r) < _sort_key(best[k]):
            best[k] = r
    return list(best.values())


def incremental_fact(rows: list[dict], lookback_days: int = 3, loads=None) -> dict[str, tuple]:
    """Apply each distinct ``loaded_at`` in order, exactly as a daily scheduler
    would: current versions so far, lookback cutoff from the fact, aggregate,
    replace keys. ``rows`` carry id, customer, ordered_at, order_total,
    updated_at, loaded_at."""
    by_load = defaultdict(list)
    for r in _break_ties(rows):
        by_load[r["loaded_at"]].append(r)
    current: dict[str, dict] = {}
    fact: dict[str, tuple] = {}
    for i, load in enumerate(sorted(by_load) if loads is None else loads):
        for r in by_load[load]:
            old = current.get(r["id"])
            if old is None or (r["updated_at"], r["loaded_at"]) >= (old["updated_at"], old["loaded_at"]):
                current[r["id"]] = r
        if i == 0:
            cutoff = None
        else:
            newest = max((v[2] for v in fact.values()), default=None)
            cutoff = dt.date(1970, 1, 1) if newest is None else newest - dt.timedelta(days=lookback_days)
        groups: dict[tuple, list] = defaultdict(list)
        for r in current.values():
            day = r["ordered_at"].date()
            if cutoff is None or day >= cutoff:
                groups[(r["customer"], day)].append(r)
        for (cust, day), orders in groups.items():
            amounts = [decimal.Decimal(o["order_total"]) / 100 for o in orders if o["order_total"] is not None]
            total = sum(amounts) if amounts else None
            fact[md5_key(cust, day)] = (
                md5_key(cust, day), cust, day, len({o["id"] for o in orders}),
                total, max(o["updated_at"] for o in orders),
            )
    return fact


def snapshot_history(rows: list[dict], strategy: str = "timestamp") -> list[tuple]:
    """Apply each extract in order, one at a time, as a snapshot run would.

    ``rows`` are staged extract rows (one per id and extract): customer_id,
    customer_name, email, subscription_status, updated_at, loaded_at."""
    by_extract = defaultdict(dict)
    for r in rows:
        by_extract[r["loaded_at"]][r["customer_id"]] = r
    history: list[dict] = []
    open_row: dict[str, dict] = {}
    last_close: dict[str, dt.datetime] = {}
    check = ("customer_name", "email", "subscription_status")
    for load in sorted(by_extract):
        extract = by_extract[load]
        for cid, o in list(open_row.items()):
            if cid not in extract:
                o["valid_to"] = load
                last_close[cid] = load
                del open_row[cid]
        for cid, r in extract.items():
            o = open_row.get(cid)
            if o is None:
                if strategy == "check":
                    start = load
                elif cid in last_close:
                    start = max(r["updated_at"], last_close[cid])
                else:
                    start = r["updated_at"]
            else:
                if strategy == "check":
                    if all(r[c] == o[c] for c in check):
                        continue
                    start = load
                else:
                    if not r["updated_at"] > o["updated_at"]:
                        continue
                    start = r["updated_at"]
                o["valid_to"] = start
                last_close[cid] = start
            new = {k: r[k] for k in ("customer_id", "customer_name", "email", "subscription_status", "updated_at")}
            new.update(valid_from=start, valid_to=None)
            history.append(new)
            open_row[cid] = new
    cols = ("customer_id", "customer_name", "email", "subscription_status", "updated_at", "valid_from", "valid_to")
    return [tuple(h[c] for c in cols) for h in history]
