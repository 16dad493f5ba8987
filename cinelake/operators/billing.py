"""Billing runs: settle gateway callbacks, book PayPal captures, open checkouts, apply purchases."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.codec import fresh_code
from cinelake.operators.fold import ordered_fold
from cinelake.operators.gateway import payment_url
from cinelake.operators.openings import openings
from cinelake.operators.orders import PRORATE_DAYS, UPGRADE_FEE, quote_amount
from cinelake.runtime import MAX_DIMENSION_ROWS, bounded_broadcast

# A purchase that starts a period buys 30 days.
PERIOD = dt.timedelta(days=30)
# Pending orders younger than this are reused by a repeated checkout.
REUSE_SECONDS = 9
# Fixed VND per USD rate used to price PayPal captures.
USD_RATE = 25_000

# Keys with more events are spread over the cluster; one task steps through the others.
MOST_FOLDED = 100_000
_MOMENT = dt.timedelta(microseconds=1)

_SUB_COLS = ("user_id", "plan_id", "is_active", "using_start", "using_end")


def settle_callbacks(
    callbacks: DataFrame,
    orders: DataFrame,
    vnpay_payments: DataFrame,
    plans: DataFrame,
    order: tuple[str, ...] = ("ts", "event_id"),
) -> DataFrame:
    """Reconcile valid callbacks against orders and payment rows.

    Code, first that applies: '97' bad signature, '01' no payment row (or no
    order with its payment id), '04' amount differs, '02' order already paid
    (in the snapshot or by an earlier callback), '00' unsettled when the
    gateway declined, '02' unknown plan, else '00' settled. Only the first
    settling callback of a payment settles; it is found with one min per
    payment (map-side combined), so replays and retries need no loop.
    ``order`` names the columns that decide which callback came first.
    """
    order_rows = orders.groupBy("payment_id").agg(
        F.bool_or(F.col("status") == "PAID").alias("_paid"), F.lit(True).alias("_has_order")
    )
    pay = vnpay_payments.select("payment_id", F.col("amount").alias("_pay_amount")).join(order_rows, "payment_id", "inner")
    known = bounded_broadcast(plans.select("plan_id").distinct().withColumn("_plan_ok", F.lit(True)), MAX_DIMENSION_ROWS)
    c = callbacks.join(pay, "payment_id", "left").join(known, "plan_id", "left")
    bad_sig = ~F.col("signature_ok")
    no_pay = F.col("_has_order").isNull()
    bad_amount = F.col("amount") != F.col("_pay_amount").cast("decimal(20,2)")
    declined = F.coalesce(F.col("response_code") != "00", F.lit(True))
    unknown_plan = F.col("_plan_ok").isNull()
    gate = bad_sig | no_pay | F.coalesce(bad_amount, F.lit(True))
    would_settle = ~gate & ~F.col("_paid") & ~declined & ~unknown_plan
    c = c.withColumn("_cand", F.coalesce(would_settle, F.lit(False)))
    me = F.struct(*order)
    first = c.where("_cand").groupBy("payment_id").agg(F.min(F.struct(*order)).alias("_first"))
    c = c.join(first, "payment_id", "left")
    paid_before = F.col("_paid") | F.coalesce(F.col("_first") < me, F.lit(False))
    code = (
        F.when(bad_sig, "97")
        .when(no_pay, "01")
        .when(F.coalesce(bad_amount, F.lit(True)), "04")
        .when(paid_before, "02")
        .when(declined, "00")
        .when(unknown_plan, "02")
        .otherwise("00")
    )
    settles = F.coalesce(F.col("_first") == me, F.lit(False)) & F.col("_cand")
    return c.select(
        "event_id", "ts", "payment_id", code.alias("code"), settles.alias("settled"),
        "user_id", "plan_id", "amount", "paid_at", "gateway_id", "card_type", "bank_code", "trans_status",
    )


def _overlay(base: DataFrame, changes: DataFrame, key: str, values: dict) -> DataFrame:
    """Replace columns of rows whose key appears in ``changes`` (one row per key).

    ``values`` maps a base column to the ``changes`` column that replaces it.
    """
    ch = changes.withColumn("_hit", F.lit(True))
    j = base.join(ch, key, "left")
    return j.select(
        *[
            F.when(F.col("_hit"), F.col(values[c])).otherwise(F.col(c)).alias(c) if c in values else F.col(c)
            for c in base.columns
        ]
    )


def settled_orders(verdicts: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders with settled payments marked PAID with the gateway's time and amount."""
    s = verdicts.where("settled").select(
        "payment_id",
        F.lit("PAID").alias("_status"),
        F.col("paid_at").alias("_paid_at"),
        F.col("amount").cast("long").alias("_amount"),
    )
    return _overlay(orders, s, "payment_id", {"status": "_status", "paid_at": "_paid_at", "amount": "_amount"})


def settled_payments(verdicts: DataFrame, vnpay_payments: DataFrame) -> DataFrame:
    """Payment rows of settled callbacks with the gateway's bank details and amount."""
    s = verdicts.where("settled").select(
        "payment_id",
        F.col("gateway_id").alias("_gateway_id"),
        F.col("card_type").alias("_card_type"),
        F.col("bank_code").alias("_bank_code"),
        F.col("trans_status").alias("_trans_status"),
        F.col("amount").cast("long").alias("_amount"),
    )
    return _overlay(
        vnpay_payments,
        s,
        "payment_id",
        {
            "gateway_id": "_gateway_id",
            "card_type": "_card_type",
            "bank_code": "_bank_code",
            "trans_status": "_trans_status",
            "amount": "_amount",
        },
    )


def _split_busy(events: DataFrame, keys: list[str], most: int) -> tuple[DataFrame, DataFrame | None]:
    """Events of ordinary keys, and those of keys with more than ``most`` events (None if there are none)."""
    busy = events.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > most).select(*keys).checkpoint()
    if busy.isEmpty():
        return events, None
    return events.join(busy, keys, "left_anti"), events.join(busy, keys, "left_semi")


def _purchase_machine(period: dt.timedelta):
    def machine(key):
        state = {"seeded": False}

        def step(ev):
            if ev["_seed"]:
                state.update(seeded=True, user_id=ev["user_id"], plan_id=ev["plan_id"], is_active=ev["is_active"],
                             using_start=ev["using_start"], using_end=ev["using_end"])
            elif state["seeded"]:
                t = ev["ts"]
                state["plan_id"] = ev["plan_id"]
                state["is_active"] = True
                if state["using_end"] is None or state["using_end"] < t:
                    state["using_start"] = t
                    state["using_end"] = t + period
            return []

        step.finish = lambda: [state] if state["seeded"] else []
        return step

    return machine


def _sub_stream(subscriptions: DataFrame, purchases: DataFrame) -> DataFrame:
    """Snapshot rows (as seeds) and purchases of the same users, in one event frame."""
    no_ts = F.lit(None).cast("timestamp_ntz")
    seeds = subscriptions.select(
        *_SUB_COLS, no_ts.alias("ts"), F.lit(None).cast("long").alias("event_id"), F.lit(True).alias("_seed")
    )
    evs = purchases.select(
        "user_id", "plan_id", F.lit(None).cast("boolean").alias("is_active"), no_ts.alias("using_start"),
        no_ts.alias("using_end"), "ts", "event_id", F.lit(False).alias("_seed"),
    )
    return seeds.unionByName(evs)


def apply_purchases(
    subscriptions: DataFrame,
    purchases: DataFrame,
    period: dt.timedelta = PERIOD,
    order: tuple[str, ...] = ("ts", "event_id"),
    most_folded: int = MOST_FOLDED,
) -> DataFrame:
    """The subscription snapshot after purchases (user_id, plan_id, ts, event_id) in order.

    A purchase sets the plan and activates it; a missing or ended period
    (end before the purchase) restarts for 30 days, a running one is kept.
    Users without a subscription row get none. Rows of users who bought
    nothing pass through without entering the fold; buyers' rows are folded
    with their purchases, seeded from the snapshot. Users with more than
    ``most_folded`` purchases in time order are spread over many tasks.
    """
    if order == ("ts", "event_id"):
        purchases, busy = _split_busy(purchases, ["user_id"], most_folded)
        if busy is not None:
            theirs = subscriptions.join(busy.select("user_id").distinct(), "user_id", "left_semi")
            others = subscriptions.join(busy.select("user_id").distinct(), "user_id", "left_anti")
            return apply_purchases(others, purchases, period, order, most_folded).unionByName(_busy_subscriptions(theirs, busy, period))
    buyers = purchases.select("user_id").distinct()
    touched = subscriptions.join(buyers, "user_id", "left_semi")
    untouched = subscriptions.join(buyers, "user_id", "left_anti")
    folded = ordered_fold(
        _sub_stream(touched, purchases.join(touched.select("user_id"), "user_id", "left_semi")),
        ["user_id"],
        [F.col("_seed").desc(), *order],
        _purchase_machine(period),
        "user_id long, plan_id string, is_active boolean, using_start timestamp_ntz, using_end timestamp_ntz",
    )
    return untouched.unionByName(folded)


def _busy_subscriptions(subscriptions: DataFrame, purchases: DataFrame, period: dt.timedelta) -> DataFrame:
    """``apply_purchases`` for buyers whose purchases are spread over many tasks."""
    seeded = purchases.join(subscriptions.select("user_id", (F.col("using_end") + F.lit(_MOMENT)).alias("opens_from")), "user_id")
    opened = openings(seeded, ["user_id"], period + _MOMENT).where("at = opened_at")
    start = opened.groupBy("user_id").agg(F.max("ts").alias("_start"))
    last = purchases.groupBy("user_id").agg(F.max_by("plan_id", F.struct("ts", "event_id")).alias("_plan"))
    return subscriptions.join(last, "user_id").join(start, "user_id", "left").select(
        "user_id", F.col("_plan").alias("plan_id"), F.lit(True).alias("is_active"),
        F.coalesce("_start", "using_start").alias("using_start"), F.coalesce(F.col("_start") + F.lit(period), "using_end").alias("using_end"),
    )


def usd_amount(amount) -> Decimal | None:
    """VND to USD at the fixed rate, the exact quotient rounded to three significant digits."""
    if amount is None:
        return None
    q = Decimal(amount) / Decimal(USD_RATE)
    if q == 0:
        return Decimal(0)
    exp = q.adjusted() - 2
    return q.quantize(Decimal(1).scaleb(exp), rounding=ROUND_HALF_UP)


def _capture_machine(period: dt.timedelta, fee: int, prorate_days: int):
    def quote(prices, state, target, t):
        if not state["seeded"] or state["plan_id"] not in prices:
            return None
        end = state["using_end"]
        if end is None or end < t:
            return prices[target]
        days = (end - t).days
        credit = Decimal(days) * Decimal(prices[state["plan_id"]]) / Decimal(prorate_days)
        credit = int(credit.quantize(Decimal(1), rounding=ROUND_HALF_UP))
        return prices[target] - credit + fee

    def machine(key):
        state = {"seeded": False}

        def step(ev):
            if ev["_seed"]:
                state.update(seeded=True, plan_id=ev["plan_id"], is_active=ev["is_active"],
                             using_start=ev["using_start"], using_end=ev["using_end"])
                return []
            prices = dict(ev["_prices"] or [])
            target, t = ev["plan_id"], ev["ts"]
            row = {"event_id": ev["event_id"], "user_id": ev["user_id"], "plan_id": target, "ts": t}
            if target not in prices:
                return [dict(row, status="no_plan", amount=None, amount_usd=None)]
            amount = quote(prices, state, target, t)
            if state["seeded"]:
                state["plan_id"] = target
                state["is_active"] = True
                if state["using_end"] is None or state["using_end"] < t:
                    state["using_start"] = t
                    state["using_end"] = t + period
            return [dict(row, status="paid", amount=amount, amount_usd=usd_amount(amount))]

        return step

    return machine


def _busy_captures(captures: DataFrame, subscriptions: DataFrame, plans: DataFrame, period: dt.timedelta) -> DataFrame:
    """The report of captures of users whose captures are spread over many tasks."""
    price = bounded_broadcast(plans.select("plan_id", F.col("price").alias("_price")))
    paid = captures.join(price, "plan_id")
    subs = subscriptions.select("user_id", F.lit(True).alias("_seeded"), F.col("plan_id").alias("_first_plan"), "using_end")
    seeded = paid.join(subs, "user_id", "left").withColumn("opens_from", F.col("using_end") + F.lit(_MOMENT))
    placed = openings(seeded, ["user_id"], period + _MOMENT).join(seeded.drop("ts", "user_id", "opens_from"), "event_id").checkpoint()
    # what a capture finds: the plan of the capture before it, and the period that one fell into
    opened = placed.where("at = opened_at").select("user_id", "opened_at", (F.col("ts") + F.lit(period)).alias("_end"))
    before = placed.select("user_id", "opened_at", (F.col("at") + 1).alias("at"), F.col("plan_id").alias("_plan"))
    found = placed.drop("opened_at").join(before.join(opened, ["user_id", "opened_at"], "left").drop("opened_at"), ["user_id", "at"], "left")
    found = found.withColumn("_plan", F.when(F.col("at") > 1, F.col("_plan")).otherwise(F.col("_first_plan")))
    current = price.select(F.col("plan_id").alias("_plan"), F.col("_price").alias("_current"))
    _, _, quote = quote_amount(F.col("_price"), F.col("_current"), F.coalesce("_end", "using_end"), F.col("ts"))
    quoted = found.join(current, "_plan", "left").withColumn("amount", F.when(F.col("_seeded") & F.col("_current").isNotNull(), quote))
    usd = F.udf(usd_amount, "decimal(18,8)", useArrow=True)
    done = quoted.select("event_id", "user_id", "plan_id", "ts", F.lit("paid").alias("status"), "amount", usd("amount").alias("amount_usd"))
    rest = captures.join(price, "plan_id", "left_anti").select("event_id", "user_id", "plan_id", "ts", F.lit("no_plan").alias("status"))
    return done.unionByName(rest, allowMissingColumns=True)


def book_paypal_captures(
    captures: DataFrame, subscriptions: DataFrame, plans: DataFrame, orders: DataFrame, period: dt.timedelta = PERIOD, most_folded: int = MOST_FOLDED
):
    """Book captured PayPal payments in (ts, event_id) order.

    A capture of an unknown plan is 'no_plan' and writes nothing. Otherwise it
    is 'paid': the amount is the upgrade quote at the capture time against the
    subscription as left by earlier captures (null without a quote), and the
    capture is a purchase for ``apply_purchases``. Returns (report, new PAID
    orders, payment rows, purchases). The plan price list (a small dimension) rides on each
    capture as a map from a one-row aggregate, so the fold needs no driver
    round trip.
    """
    cap = captures.select("event_id", "ts", "user_id", "plan_id", "gateway_id", "email", "payer_id")
    prices = plans.agg(F.map_from_entries(F.collect_list(F.struct("plan_id", "price")))).scalar()
    users, busy = _split_busy(cap.where(F.col("user_id").isNotNull()), ["user_id"], most_folded)
    seeds = subscriptions.join(users.select("user_id").distinct(), "user_id", "left_semi")
    stream = _sub_stream(seeds, users).withColumn("_prices", F.when(~F.col("_seed"), prices))
    report = ordered_fold(
        stream,
        ["user_id"],
        [F.col("_seed").desc(), "ts", "event_id"],
        _capture_machine(period, UPGRADE_FEE, PRORATE_DAYS),
        "event_id long, user_id long, plan_id string, ts timestamp_ntz, status string, amount long, amount_usd decimal(18,8)",
    )
    # without a user there is no subscription to price against or to extend
    known = F.coalesce(F.map_contains_key(prices, F.coalesce("plan_id", F.lit(""))), F.lit(False))
    nobody = cap.where(F.col("user_id").isNull()).select(
        "event_id", "user_id", "plan_id", "ts", F.when(known, "paid").otherwise("no_plan").alias("status"),
        F.lit(None).cast("long").alias("amount"), F.lit(None).cast("decimal(18,8)").alias("amount_usd"),
    )
    report = report.unionByName(nobody)
    if busy is not None:
        report = report.unionByName(_busy_captures(busy, subscriptions, plans, period))
    paid = report.where(F.col("status") == "paid").join(cap.select("event_id", "gateway_id", "email", "payer_id"), "event_id")
    last_id = orders.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    new_orders = paid.select(
        (last_id + F.col("event_id")).alias("id"),
        fresh_code("OD", F.lit("paypal"), F.col("event_id")).alias("order_id"),
        "user_id", "plan_id", F.lit("PAYPAL").alias("payment_method"),
        fresh_code("PAYPAL_", F.col("event_id")).alias("payment_id"),
        F.lit("PAID").alias("status"), "amount", F.lit(None).cast("string").alias("payment_url"),
        F.col("ts").alias("created_at"), F.col("ts").alias("paid_at"),
    )
    payments = paid.select(
        "gateway_id", fresh_code("PAYPAL_", F.col("event_id")).alias("payment_id"), "email", "payer_id",
        "amount_usd", F.col("ts").alias("created_at"),
    )
    purchases = report.where(F.col("status") == "paid").select("user_id", "plan_id", "ts", "event_id")
    out = report.select("event_id", "user_id", "plan_id", "status", "amount", "amount_usd")
    return out, new_orders, payments, purchases


class Merchant:
    """Gateway merchant settings used to build and sign payment URLs."""

    def __init__(
        self,
        key: str,
        tmn_code: str,
        pay_url: str,
        return_url: str,
        description: str = "Thanh toan GD: {payment_id}, goi cuoc: {plan_id}, nguoi dung: {user_id},",
        locale: str = "vn",
        currency: str = "VND",
        version: str = "2.1.0",
    ):
        self.key = key
        self.tmn_code = tmn_code
        self.pay_url = pay_url
        self.return_url = return_url
        self.description = description
        self.locale = locale
        self.currency = currency
        self.version = version

    def order_info(self, payment_id, plan_id, user_id) -> F.Column:
        """The order description with payment id, plan and user filled in."""
        parts = []
        rest = self.description
        for field, col in (("{payment_id}", payment_id), ("{plan_id}", plan_id), ("{user_id}", user_id)):
            head, _, rest = rest.partition(field)
            parts += [F.lit(head), col.cast("string")]
        parts.append(F.lit(rest))
        return F.concat(*parts)

    def signed_url(self, amount, payment_id, plan_id, user_id, ts, ip) -> F.Column:
        params = [
            ("vnp_Amount", amount * 100),
            ("vnp_Command", F.lit("pay")),
            ("vnp_CreateDate", F.date_format(ts, "yyyyMMddHHmmss")),
            ("vnp_CurrCode", F.lit(self.currency)),
            ("vnp_IpAddr", ip),
            ("vnp_Locale", F.lit(self.locale)),
            ("vnp_OrderInfo", self.order_info(payment_id, plan_id, user_id)),
            ("vnp_OrderType", F.lit("other")),
            ("vnp_ReturnUrl", F.lit(self.return_url)),
            ("vnp_TmnCode", F.lit(self.tmn_code)),
            ("vnp_TxnRef", payment_id),
            ("vnp_Version", F.lit(self.version)),
        ]
        return payment_url(params, self.pay_url, self.key)


def _checkout_machine(reuse: dt.timedelta):
    def machine(key):
        state = {"p": None}

        def step(ev):
            if ev["_seed"]:
                state["p"] = {k: ev[k] for k in ("created_at", "order_id", "payment_id", "amount", "payment_url")}
                return []
            p, t = state["p"], ev["ts"]
            out = {"event_id": ev["event_id"], "user_id": ev["user_id"], "plan_id": ev["plan_id"]}
            if p is not None and t - p["created_at"] < reuse:
                return [dict(out, outcome="reused", amount=p["amount"], order_id=p["order_id"],
                             payment_id=p["payment_id"], payment_url=p["payment_url"])]
            new = {"created_at": t, "order_id": ev["order_id"], "payment_id": ev["payment_id"],
                   "amount": ev["amount"], "payment_url": ev["payment_url"]}
            row = dict(out, outcome="replaced" if p else "new", amount=new["amount"], order_id=new["order_id"],
                       payment_id=new["payment_id"], payment_url=new["payment_url"],
                       dropped_order_id=p["order_id"] if p else None,
                       dropped_payment_id=p["payment_id"] if p else None)
            state["p"] = new
            return [row]

        return step

    return machine


def _busy_checkouts(checkouts: DataFrame, pending: DataFrame, reuse: dt.timedelta) -> DataFrame:
    """What becomes of checkouts of users and plans whose checkouts are spread over many tasks."""
    keys, order = ["user_id", "plan_id"], ["order_id", "payment_id", "amount", "payment_url"]
    stored = pending.select(*keys, F.struct(*order).alias("_stored"), (F.col("created_at") + F.lit(reuse)).alias("opens_from"))
    seeded = checkouts.join(stored, keys, "left")
    placed = openings(seeded, keys, reuse).drop("ts", *keys).join(seeded.select("event_id", *keys, "_stored", F.struct(*order).alias("_own")), "event_id").checkpoint()
    opened = placed.where("at = opened_at").select(*keys, "opened_at", F.col("_own").alias("_order"))
    reused = placed.where(F.col("opened_at").isNull() | (F.col("at") != F.col("opened_at"))).join(opened, [*keys, "opened_at"], "left")
    reused = reused.select("event_id", *keys, F.lit("reused").alias("outcome"), F.coalesce("_order", "_stored").alias("_o"))
    before = placed.select(*keys, (F.col("at") + 1).alias("at"), "opened_at").join(opened, [*keys, "opened_at"]).drop("opened_at")
    made = placed.where("at = opened_at").join(before, [*keys, "at"], "left").withColumn("_old", F.coalesce("_order", "_stored"))
    made = made.select(
        "event_id", *keys, F.when(F.col("_old").isNull(), "new").otherwise("replaced").alias("outcome"), F.col("_own").alias("_o"),
        F.col("_old.order_id").alias("dropped_order_id"), F.col("_old.payment_id").alias("dropped_payment_id"),
    )
    return made.unionByName(reused, allowMissingColumns=True).select("*", "_o.*").drop("_o")


def checkout_run(
    checkouts: DataFrame,
    orders: DataFrame,
    vnpay_payments: DataFrame,
    subscriptions: DataFrame,
    plans: DataFrame,
    merchant: Merchant,
    reuse_seconds: int = REUSE_SECONDS,
    most_folded: int = MOST_FOLDED,
):
    """Turn gateway checkouts into pending orders with signed payment URLs.

    Per (user, plan), in (ts, event_id) order: a pending order younger than
    ``reuse_seconds`` is reused; an older one is deleted with its payment row
    and replaced; otherwise a new order opens, as it always does without a user.
    Amounts are upgrade quotes at the checkout time. Ids are hashes of the event id, so a re-run mints the
    same ids. Returns (report, new order_history, new vnpay_payments).
    """
    price = bounded_broadcast(plans.select("plan_id", "price"), MAX_DIMENSION_ROWS)
    cur = price.select(F.col("plan_id").alias("_cur_plan"), F.col("price").alias("_cur"))
    c = (
        checkouts.select("event_id", "ts", "user_id", "plan_id", "ip")
        .join(price, "plan_id", "left")
        .join(subscriptions.select("user_id", F.col("plan_id").alias("_cur_plan"), "using_end"), "user_id", "left")
        .join(cur, "_cur_plan", "left")
    )
    _, _, quote = quote_amount(F.col("price"), F.col("_cur"), F.col("using_end"), F.col("ts"))
    known = F.col("price").isNotNull()
    c = c.withColumn("amount", F.when(F.col("_cur").isNotNull(), quote)).withColumn("_known", known)
    order_id = fresh_code("OD", F.lit("vnpay"), F.col("event_id"))
    payment_id = fresh_code("VNPAY_", F.col("event_id"))
    c = c.withColumn("order_id", order_id).withColumn("payment_id", payment_id)
    c = c.withColumn(
        "payment_url",
        merchant.signed_url(F.col("amount"), F.col("payment_id"), F.col("plan_id"), F.col("user_id"), F.col("ts"), F.col("ip")),
    )
    pend = orders.where(F.col("status") == "PENDING")
    latest = pend.groupBy("user_id", "plan_id").agg(
        F.max_by(F.struct("created_at", "order_id", "payment_id", "amount", "payment_url"), F.struct("created_at", "id")).alias("_p")
    )
    reuse = dt.timedelta(seconds=reuse_seconds)
    live, busy = _split_busy(c.where("_known AND user_id IS NOT NULL"), ["user_id", "plan_id"], most_folded)
    seeds = latest.join(live.select("user_id", "plan_id").distinct(), ["user_id", "plan_id"], "left_semi").select(
        "user_id", "plan_id", F.col("_p.created_at").alias("created_at"), F.col("_p.order_id").alias("order_id"),
        F.col("_p.payment_id").alias("payment_id"), F.col("_p.amount").alias("amount"),
        F.col("_p.payment_url").alias("payment_url"), F.lit(None).cast("timestamp_ntz").alias("ts"),
        F.lit(None).cast("long").alias("event_id"), F.lit(True).alias("_seed"),
    )
    evs = live.select(
        "user_id", "plan_id", F.lit(None).cast("timestamp_ntz").alias("created_at"), "order_id", "payment_id",
        "amount", "payment_url", "ts", "event_id", F.lit(False).alias("_seed"),
    )
    folded = ordered_fold(
        seeds.unionByName(evs),
        ["user_id", "plan_id"],
        [F.col("_seed").desc(), "ts", "event_id"],
        _checkout_machine(reuse),
        "event_id long, user_id long, plan_id string, outcome string, amount long, order_id string, "
        "payment_id string, payment_url string, dropped_order_id string, dropped_payment_id string",
    )
    nobody = c.where("_known AND user_id IS NULL").select(
        "event_id", "user_id", "plan_id", F.lit("new").alias("outcome"), "amount", "order_id", "payment_id", "payment_url"
    )
    folded = folded.unionByName(nobody, allowMissingColumns=True)
    if busy is not None:
        stored = latest.select("user_id", "plan_id", "_p.*")
        folded = folded.unionByName(_busy_checkouts(busy, stored, reuse))
    no_plan = c.where(~F.col("_known")).select(
        "event_id", "user_id", "plan_id", F.lit("no_plan").alias("outcome"), F.lit(None).cast("long").alias("amount"),
        F.lit(None).cast("string").alias("order_id"), F.lit(None).cast("string").alias("payment_id"),
        F.lit(None).cast("string").alias("payment_url"),
    )
    cols = ["event_id", "user_id", "plan_id", "outcome", "amount", "order_id", "payment_id", "payment_url"]
    report = folded.select(*cols).unionByName(no_plan)
    created = folded.where(F.col("outcome") != "reused").join(c.select("event_id", "ts", "ip"), "event_id")
    dropped_orders = folded.where(F.col("dropped_order_id").isNotNull()).select(F.col("dropped_order_id").alias("order_id"))
    dropped_pay = folded.where(F.col("dropped_payment_id").isNotNull()).select(F.col("dropped_payment_id").alias("payment_id"))
    max_id = orders.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    new_orders = created.select(
        (max_id + F.col("event_id")).alias("id"), "order_id", "user_id", "plan_id", F.lit("VNPAY").alias("payment_method"),
        "payment_id", F.lit("PENDING").alias("status"), "amount", "payment_url", F.col("ts").alias("created_at"),
        F.lit(None).cast("timestamp_ntz").alias("paid_at"),
    )
    new_pay = created.select(
        "payment_id", F.lit(None).cast("string").alias("gateway_id"),
        merchant.order_info(F.col("payment_id"), F.col("plan_id"), F.col("user_id")).alias("description"),
        F.lit("01").alias("trans_status"), F.lit(None).cast("string").alias("card_type"),
        F.lit(None).cast("string").alias("bank_code"), "amount", F.col("ts").alias("created_at"),
    )
    order_history = orders.unionByName(new_orders).join(dropped_orders, "order_id", "left_anti")
    payments = vnpay_payments.unionByName(new_pay).join(dropped_pay, "payment_id", "left_anti")
    return report, order_history.select(*orders.columns), payments.select(*vnpay_payments.columns)
