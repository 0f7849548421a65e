"""A plain serial model of the ledger rules, used as the test oracle.

It applies requests one at a time in seq order over Python dicts; it is
only run on the small test tables.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

PRICES = {"earplugs": Decimal("30.00"), "headphones": Decimal("150.00"),
          "dim lights": Decimal("30.00"), "fidget spinners": Decimal("50.00"),
          "weighted blanket": Decimal("250.00"), "fragrance": Decimal("300.00")}
MAX = Decimal("999999.99")


def cents(x):
    return None if x is None else Decimal(x).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def serial_replay(users, balances, requests, kinds=("open", "transfer", "gift")):
    """users: {id: verified}; balances: [(balance_id, user_id, balance)];
    requests: [dict] with seq, kind, user_id, peer_id, amount, gift_type."""
    rows = {("existing", b): [u, Decimal(v)] for b, u, v in balances}
    out = {}
    for r in sorted(requests, key=lambda r: r["seq"]):
        kind = r["kind"]
        if kind not in kinds:
            continue
        seq, u, p = r["seq"], r["user_id"], r["peer_id"]
        if kind == "open":
            amt = cents(r["amount"])
            if u in users and users[u] is False:
                res = "unverified"
            elif amt is not None and abs(amt) > MAX:
                res = "overflow"
            elif amt is None:
                res = "not_null"
            elif u is not None and u not in users:
                res = "foreign_key"
            else:
                res = "ok"
                rows[("opened", seq)] = [u, amt]
            out[seq] = (kind, amt, res, None)
            continue
        mine = [k for k, v in rows.items() if u is not None and v[0] == u]
        if kind == "transfer":
            amt = cents(r["amount"])
            theirs = [k for k, v in rows.items() if p is not None and v[0] == p]
            if amt is not None and amt <= 0:
                res = "non_positive"
            elif len(mine) > 1:
                res = "ambiguous_balance"
            elif not mine:
                res = "no_balance"
            else:
                bal = rows[mine[0]][1]
                if bal <= 0 or (amt is not None and bal < amt):
                    res = "insufficient"
                elif amt is None:
                    res = "not_null"
                else:
                    after = {k: rows[k][1] for k in set(mine) | set(theirs)}
                    after[mine[0]] -= amt
                    for k in theirs:
                        after[k] += amt
                    if any(after[k] > MAX for k in theirs):
                        res = "overflow"
                    elif u not in users or (p is not None and p not in users):
                        res = "foreign_key"
                    else:
                        res = "ok"
                        for k, v in after.items():
                            rows[k][1] = v
            out[seq] = (kind, amt, res, len(theirs))
        else:
            g = r["gift_type"]
            price = PRICES.get(g)
            if g is not None and price is None:
                res = "bad_enum"
            elif g is None:
                res = "no_such_gift"
            elif len(mine) > 1:
                res = "ambiguous_balance"
            elif not mine:
                res = "no_balance"
            else:
                bal = rows[mine[0]][1]
                if bal <= 0 or bal < price:
                    res = "insufficient"
                elif u not in users or (p is not None and p not in users):
                    res = "foreign_key"
                else:
                    res = "ok"
                    rows[mine[0]][1] = bal - price
            out[seq] = (kind, price, res, None)
    closing = {k: v[1] for k, v in rows.items()}
    return out, closing
