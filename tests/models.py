"""Plain-Python models of the order-dependent jobs, written straight from their rules.

They read the same Parquet tables (through DuckDB) and replay requests one
by one, as the service would. Tests compare the Spark jobs with them.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import os
import urllib.parse
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import duckdb

WEEK = dt.timedelta(days=7)
FIVE_MIN = dt.timedelta(minutes=5)
MONTH = dt.timedelta(days=30)


def table(base_dir: str, name: str) -> list[dict]:
    cur = duckdb.connect().execute(f"SELECT * FROM read_parquet('{os.path.join(base_dir, name)}.parquet')")
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def distinct_requests(log: list[dict], kinds) -> list[dict]:
    seen, out = set(), []
    for r in log:
        if r["kind"] in kinds and r["event_id"] not in seen:
            seen.add(r["event_id"])
            out.append(r)
    return out


def by_time(r):
    return (r["ts"], r["event_id"])


def by_arrival(r):
    return r["event_id"]


# ---- device slots --------------------------------------------------------------


def device_slots(base_dir: str, with_access: bool = False, order=by_time) -> dict[int, tuple]:
    users = table(base_dir, "users")
    subs = {s["user_id"]: s for s in table(base_dir, "subscriptions")}
    plans = {p["plan_id"]: p for p in table(base_dir, "plans")}
    by_name: dict[str, int] = {}
    for u in users:
        if u["username"] is not None:
            by_name[u["username"]] = min(by_name.get(u["username"], u["user_id"]), u["user_id"])
    user = {u["user_id"]: u for u in users}
    kinds = {"login", "logout"} | ({"access"} if with_access else set())
    events = sorted(distinct_requests(table(base_dir, "request_log"), kinds), key=order)
    state = defaultdict(lambda: {"ips": [], "token": None, "issued": None, "expires": None})
    out = {}
    for ev in events:
        kind, ts = ev["kind"], ev["ts"]
        if kind == "login":
            uid = by_name.get(ev["username"])
            if uid is None:
                out[ev["event_id"]] = ("login", None, "unknown", None, None)
                continue
            u = user[uid]
            sub = subs.get(uid)
            plan = plans.get(sub["plan_id"]) if sub else None
            outcome = "locked" if not u["is_active"] else ("no_plan" if plan is None else "ok")
            st = state[uid]
            if outcome == "ok":
                a, n, limit = ev["ip"], ev["token"], plan["max_connections"]
                if st["token"] is not None and ts - st["issued"] > WEEK:
                    st["token"], st["issued"] = n, ts
                if not st["ips"] or st["token"] is None:
                    st.update(token=n, issued=ts, ips=[a])
                elif len(st["ips"]) > limit or (len(st["ips"]) == limit and a not in st["ips"]):
                    st.update(token=n, issued=ts, ips=[a])
                elif a not in st["ips"]:
                    st["ips"] = st["ips"] + [a]
                st["expires"] = ts + WEEK
            out[ev["event_id"]] = ("login", uid, outcome, tuple(st["ips"]), st["token"])
        elif kind == "logout":
            uid = ev["user_id"]
            if uid is None:
                out[ev["event_id"]] = ("logout", None, "ok", None, None)
                continue
            st = state[uid]
            st.update(token=None, issued=None, expires=None)
            out[ev["event_id"]] = ("logout", uid, "ok", tuple(st["ips"]), None)
        else:
            uid = ev["user_id"]
            st = state[uid] if uid in state else None
            u = user.get(uid)
            priv = bool(u is not None and u["role"] in ("admin", "manager"))
            if st is None:
                out[ev["event_id"]] = ("access", uid, False, False, priv)
            else:
                ok = st["token"] is not None and ev["token"] == st["token"] and st["expires"] is not None and ts < st["expires"]
                out[ev["event_id"]] = ("access", uid, ok, ev["ip"] in st["ips"], priv)
    return out


# ---- tokens --------------------------------------------------------------------


def token_lifecycle(base_dir: str) -> dict[int, tuple]:
    users = table(base_dir, "users")
    email_of = {u["user_id"]: u["email"] for u in users}
    by_mail: dict[str, int] = {}
    for u in users:
        if u["email"] is not None:
            by_mail[u["email"]] = min(by_mail.get(u["email"], u["user_id"]), u["user_id"])
    kinds = {"email_request", "reset_request", "email_verify", "reset_verify"}
    events = sorted(distinct_requests(table(base_dir, "request_log"), kinds), key=by_time)
    em = defaultdict(lambda: [None, None])  # value, expiry
    rs = defaultdict(lambda: [None, None])
    out = {}
    for ev in events:
        k, ts, tok = ev["kind"], ev["ts"], ev["token"]
        if k == "email_request":
            uid = ev["user_id"]
            if ev["email"] is None or ev["email"] != email_of.get(uid) or (em[uid][1] is not None and ts <= em[uid][1]):
                res = "refused"
            else:
                em[uid] = [tok, ts + FIVE_MIN]
                res = "issued"
        elif k == "reset_request":
            uid = by_mail.get(ev["email"])
            if uid is None:
                res = "unknown"
            elif rs[uid][1] is not None and ts < rs[uid][1]:
                res = "refused"
            else:
                rs[uid] = [tok, ts + FIVE_MIN]
                res = "issued"
        elif k == "email_verify":
            uid = ev["user_id"]
            if ev["email"] is None or ev["email"] != email_of.get(uid):
                res = "invalid"
            elif em[uid][1] is None or ts > em[uid][1]:
                res = "expired"
            elif tok != em[uid][0]:
                res = "invalid"
            else:
                em[uid] = [None, None]
                res = "verified"
        else:
            holders = [u for u, (v, _) in rs.items() if v is not None and v == tok]
            uid = min(holders) if holders else None
            if uid is None:
                res = "invalid"
            elif ts > rs[uid][1]:
                res = "expired"
            else:
                rs[uid] = [None, None]
                res = "reset"
        out[ev["event_id"]] = (k, uid, res)
    return out


# ---- gateway ------------------------------------------------------------------

# the sandbox merchant key the test payment tables were signed with (not a live secret)
KEY = b"Q3VJ8ZK2M7XW5RT9LB4NC6PD1HF0GYSA"


def _enc(v: str) -> str:
    return urllib.parse.quote(v, safe="-_.!~*'()").replace("%20", "+")


def parse_callback(query: str | None):
    """(valid, fields dict, signature_ok) of a callback query string."""
    if query is None:
        return False, None, None
    pairs = []
    for p in query.split("&"):
        if "=" not in p:
            return False, None, None
        n, v = p.split("=", 1)
        try:
            v = urllib.parse.unquote_plus(v, errors="strict")
        except UnicodeDecodeError:
            return False, None, None
        pairs.append((n, v))
    names = [n for n, _ in pairs]
    if len(set(names)) != len(names):
        return False, None, None
    d = dict(pairs)
    if any(r not in d for r in ("vnp_TxnRef", "vnp_Amount", "vnp_PayDate", "vnp_ResponseCode", "vnp_OrderInfo", "vnp_SecureHash")):
        return False, None, None
    text = "&".join(f"{n}={_enc(v)}" for n, v in sorted(p for p in pairs if p[0] not in ("vnp_SecureHash", "vnp_SecureHashType")))
    return True, d, hmac.new(KEY, text.encode(), hashlib.sha512).hexdigest() == d["vnp_SecureHash"]


def info_parts(info: str) -> list[str]:
    import re

    return [m.strip() for m in re.findall(r":([^,]*),", info)]


def apply_purchase(sub: dict, plan_id: str, t):
    sub["plan_id"] = plan_id
    sub["is_active"] = True
    if sub["using_end"] is None or sub["using_end"] < t:
        sub["using_start"], sub["using_end"] = t, t + MONTH


def settle(base_dir: str, order=by_time):
    """Verdicts per valid callback and the purchases they cause."""
    orders = table(base_dir, "order_history")
    pays = {p["payment_id"]: p for p in table(base_dir, "vnpay_payments")}
    plans = {p["plan_id"] for p in table(base_dir, "plans")}
    paid = defaultdict(bool)
    has_order = set()
    for o in orders:
        has_order.add(o["payment_id"])
        paid[o["payment_id"]] |= o["status"] == "PAID"
    cbs = sorted(distinct_requests(table(base_dir, "request_log"), {"vnpay_ipn"}), key=order)
    verdicts, purchases = {}, []
    for cb in cbs:
        valid, d, sig = parse_callback(cb["query"])
        if not valid:
            continue
        pid = d["vnp_TxnRef"]
        parts = info_parts(d["vnp_OrderInfo"])
        plan = parts[1] if len(parts) > 1 else None
        try:
            user = int(parts[2]) if len(parts) > 2 else None
        except ValueError:
            user = None
        try:
            amount = Decimal(d["vnp_Amount"]) / 100
        except Exception:
            amount = None
        pay = pays.get(pid) if pid in has_order else None
        if not sig:
            code, ok = "97", False
        elif pay is None:
            code, ok = "01", False
        elif amount is None or amount != Decimal(pay["amount"]):
            code, ok = "04", False
        elif paid[pid]:
            code, ok = "02", False
        elif d.get("vnp_ResponseCode") != "00":
            code, ok = "00", False
        elif plan not in plans:
            code, ok = "02", False
        else:
            code, ok = "00", True
            paid[pid] = True
            purchases.append((user, plan, cb["ts"], cb["event_id"]))
        verdicts[cb["event_id"]] = (pid, code, ok)
    return verdicts, purchases


def paypal(base_dir: str):
    subs = {s["user_id"]: dict(s) for s in table(base_dir, "subscriptions")}
    price = {p["plan_id"]: p["price"] for p in table(base_dir, "plans")}
    caps = sorted(distinct_requests(table(base_dir, "request_log"), {"paypal_capture"}), key=by_time)
    out, purchases = {}, []
    for c in caps:
        uid, plan, t = c["user_id"], c["plan_id"], c["ts"]
        if plan not in price:
            out[c["event_id"]] = (uid, plan, "no_plan", None, None)
            continue
        s = subs.get(uid)
        amount = None
        if s is not None and s["plan_id"] in price:
            if s["using_end"] is None or s["using_end"] < t:
                amount = price[plan]
            else:
                days = (s["using_end"] - t).days
                credit = int((Decimal(days) * price[s["plan_id"]] / 30).quantize(Decimal(1), rounding=ROUND_HALF_UP))
                amount = price[plan] - credit + 10000
        usd = None
        if amount is not None:
            q = Decimal(amount) / Decimal(25000)
            usd = Decimal(0) if q == 0 else q.quantize(Decimal(1).scaleb(q.adjusted() - 2), rounding=ROUND_HALF_UP)
        if s is not None:
            apply_purchase(s, plan, t)
        purchases.append((uid, plan, t, c["event_id"]))
        out[c["event_id"]] = (uid, plan, "paid", amount, usd)
    return out, purchases


def rebuild(base_dir: str):
    subs = {s["user_id"]: dict(s) for s in table(base_dir, "subscriptions")}
    _, vn = settle(base_dir)
    _, pp = paypal(base_dir)
    for uid, plan, t, _ in sorted(vn + pp, key=lambda p: (p[2], p[3])):
        if uid in subs:
            apply_purchase(subs[uid], plan, t)
    return subs


def checkout(base_dir: str):
    """Outcome and amount per checkout, and which earlier order each one reuses or replaces."""
    price = {p["plan_id"]: p["price"] for p in table(base_dir, "plans")}
    subs = {s["user_id"]: s for s in table(base_dir, "subscriptions")}
    latest: dict = {}
    for o in table(base_dir, "order_history"):
        if o["status"] == "PENDING":
            k = (o["user_id"], o["plan_id"])
            if k not in latest or (o["created_at"], o["id"]) > (latest[k]["created_at"], latest[k]["id"]):
                latest[k] = {"created_at": o["created_at"], "id": o["id"], "order": o["order_id"], "amount": o["amount"]}
    out = {}
    for c in sorted(distinct_requests(table(base_dir, "request_log"), {"checkout"}), key=by_time):
        uid, plan, t = c["user_id"], c["plan_id"], c["ts"]
        if plan not in price:
            out[c["event_id"]] = ("no_plan", None, None)
            continue
        k = (uid, plan)
        p = latest.get(k) if uid is not None else None
        if p is not None and t - p["created_at"] < dt.timedelta(seconds=9):
            out[c["event_id"]] = ("reused", p["amount"], p["order"])
            continue
        s = subs.get(uid)
        amount = None
        if s is not None and s["plan_id"] in price:
            if s["using_end"] is None or s["using_end"] < t:
                amount = price[plan]
            else:
                days = (s["using_end"] - t).days
                credit = int((Decimal(days) * price[s["plan_id"]] / 30).quantize(Decimal(1), rounding=ROUND_HALF_UP))
                amount = price[plan] - credit + 10000
        out[c["event_id"]] = ("replaced" if p else "new", amount, p["order"] if p else None)
        latest[k] = {"created_at": t, "id": None, "order": ("new", c["event_id"]), "amount": amount}
    return out


# ---- favourites ----------------------------------------------------------------


def favourites_after(base_dir: str) -> list[tuple]:
    """(user, movie, episode, created_at, kept_id or None) rows of the new snapshot."""
    rows = [dict(r) for r in table(base_dir, "favourites")]
    changes = [
        r for r in distinct_requests(table(base_dir, "request_log"), {"favourite_add", "favourite_remove"})
        if r["user_id"] is not None and r["movie_id"] is not None and r["episode_number"] is not None
    ]
    for ch in sorted(changes, key=by_time):
        k = (ch["user_id"], ch["movie_id"], ch["episode_number"])
        if ch["kind"] == "favourite_remove":
            rows = [r for r in rows if (r["user_id"], r["movie_id"], r["episode_number"]) != k]
        elif not any((r["user_id"], r["movie_id"], r["episode_number"]) == k for r in rows):
            rows.append({"id": None, "user_id": k[0], "movie_id": k[1], "episode_number": k[2], "created_at": ch["ts"]})
    return [(r["user_id"], r["movie_id"], r["episode_number"], r["created_at"], r["id"]) for r in rows]
