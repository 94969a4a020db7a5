"""A one-request-at-a-time model of payment posting, used as the standard
the Spark jobs are tested against."""

from __future__ import annotations

from decimal import Decimal


def replay(accounts: dict[int, Decimal | None], requests: list[tuple]) -> tuple[dict, dict, list]:
    """``requests``: (id, ts, amount, from, to) already in posting order.

    Returns decisions {id: (accepted, reason)}, final balances and the
    history [(account, balance, ts)] of every changing leg."""
    bal = dict(accounts)
    decisions = {}
    history = []
    for rid, ts, amount, src, dst in requests:
        ok = (ts is not None and amount is not None and amount >= 0
              and src is not None and dst is not None and src in bal and dst in bal
              and bal_open_ok(accounts, src) and bal_open_ok(accounts, dst))
        if not ok:
            decisions[rid] = (False, "Invalid")
            continue
        if bal[src] < amount:
            decisions[rid] = (False, "Insufficient balance")
            continue
        bal[src] -= amount
        if amount != 0:
            history.append((src, bal[src], ts))
        bal[dst] += amount
        if amount != 0:
            history.append((dst, bal[dst], ts))
        decisions[rid] = (True, None)
    return decisions, bal, history


def bal_open_ok(accounts, account) -> bool:
    v = accounts.get(account)
    return v is not None and v >= 0


def replay_funds(accounts: dict, owners: set, requests: list[tuple]) -> tuple[dict, dict]:
    """Fund requests (id, user, kind, from, to, amount) already in order.

    Returns decisions {id: (accepted, reason)} and final balances."""
    bal = dict(accounts)
    lowest = {}
    for u, a in owners:
        lowest[u] = min(a, lowest.get(u, a))
    decisions = {}

    def usable(user, acc):
        return acc is not None and acc in bal and (user, acc) in owners and bal_open_ok(accounts, acc)

    for rid, user, kind, src, dst, amount in requests:
        if kind in ("deposit", "withdraw") and src is None:
            src = lowest.get(user)
        ok = kind in ("deposit", "withdraw", "transfer") and amount is not None and amount >= 0 and usable(user, src)
        if ok and kind == "transfer":
            ok = usable(user, dst)
        if not ok:
            decisions[rid] = (False, "Invalid")
        elif kind == "deposit":
            bal[src] += amount
            decisions[rid] = (True, None)
        elif kind == "withdraw":
            if bal[src] - amount < 0:
                decisions[rid] = (False, "Negative balance not allowed")
            else:
                bal[src] -= amount
                decisions[rid] = (True, None)
        else:
            if bal[src] + (amount if src == dst else 0) - amount < 0:
                decisions[rid] = (False, "Negative balance not allowed")
            else:
                bal[dst] += amount
                bal[src] -= amount
                decisions[rid] = (True, None)
    return decisions, bal
