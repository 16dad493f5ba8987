"""Order listings, payment-row checks and plan pricing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.functions.ordering import pages, paginate, positions
from cinelake.functions.text import wall_clock
from cinelake.runtime import MAX_DIMENSION_ROWS, bounded_broadcast

PAGE_SIZE = 15
# Upgrade pricing: a fee per upgrade and a fixed 30-day proration base.
UPGRADE_FEE = 10_000
PRORATE_DAYS = 30


def user_orders(orders: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """Each user's orders, newest first (null times first, then id descending), paged."""
    ranked = positions(
        orders.select("user_id", "id", "order_id", "status", "amount", "created_at"),
        [F.col("created_at").desc_nulls_first(), F.col("id").desc()],
        partition_by=["user_id"],
        total_name="_count",
    )
    return ranked.select(
        "user_id",
        "id",
        "order_id",
        "status",
        "amount",
        "created_at",
        "position",
        pages("position", size).alias("page"),
        pages("_count", size).alias("pages"),
    )


def paginate_orders(orders: DataFrame, page: int = 1, size: int = PAGE_SIZE) -> DataFrame:
    """One page of all orders by id; every row carries the page count and total.

    Page 0 reads as page 1 and a negative page is rejected.
    """
    rows = orders.select("id", "order_id", "user_id", "status", "amount")
    return paginate(rows, [F.col("id").asc()], page, size).select(*rows.columns, "position", "pages", "total")


def payment_details(orders: DataFrame, vnpay_payments: DataFrame) -> DataFrame:
    """Every order with the gateway payment row its method names.

    Only 'VNPAY' and 'PAYPAL' are known methods (exact text). VNPAY orders
    look up their vnpay_payments row; other orders get null details.
    """
    pay = vnpay_payments.select(
        "payment_id",
        F.lit("VNPAY").alias("_m"),
        F.lit(True).alias("_found"),
        "gateway_id",
        "trans_status",
        "card_type",
        "bank_code",
        F.col("amount").alias("payment_amount"),
    )
    joined = orders.join(
        pay,
        (orders["payment_id"] == pay["payment_id"]) & (orders["payment_method"] == pay["_m"]),
        "left",
    )
    is_vnpay = orders["payment_method"] == F.lit("VNPAY")
    return joined.select(
        orders["id"],
        orders["order_id"],
        orders["payment_method"],
        orders["payment_id"],
        F.coalesce(orders["payment_method"].isin("VNPAY", "PAYPAL"), F.lit(False)).alias("method_known"),
        F.when(is_vnpay, F.coalesce(F.col("_found"), F.lit(False))).alias("found"),
        "gateway_id",
        "trans_status",
        "card_type",
        "bank_code",
        "payment_amount",
    )


def order_payment_consistency(orders: DataFrame, vnpay_payments: DataFrame) -> DataFrame:
    """Disagreements between VNPAY orders and their payment rows.

    Findings: an order without a payment row, a payment row on no order, and
    paired rows whose amounts or statuses disagree.
    """
    vn = orders.where(F.col("payment_method") == F.lit("VNPAY")).select(
        "payment_id", F.col("amount").alias("order_amount"), "status"
    )
    pay = vnpay_payments.select("payment_id", F.col("amount").alias("payment_amount"), "trans_status")
    no_payment = vn.join(pay, "payment_id", "left_anti").select(
        "payment_id", F.lit("no_payment").alias("issue"), "order_amount", F.lit(None).cast("long").alias("payment_amount")
    )
    orphan = pay.join(orders.select("payment_id"), "payment_id", "left_anti").select(
        "payment_id", F.lit("orphan_payment").alias("issue"), F.lit(None).cast("long").alias("order_amount"), "payment_amount"
    )
    pairs = vn.join(pay, "payment_id", "inner")
    amount = pairs.where(~F.col("order_amount").eqNullSafe(F.col("payment_amount"))).select(
        "payment_id", F.lit("amount_mismatch").alias("issue"), "order_amount", "payment_amount"
    )
    status_bad = ((F.col("status") == "PAID") & ~F.col("trans_status").eqNullSafe(F.lit("00"))) | (
        (F.col("status") == "PENDING") & (F.col("trans_status") == "00")
    )
    status = pairs.where(F.coalesce(status_bad, F.lit(False))).select(
        "payment_id", F.lit("status_mismatch").alias("issue"), "order_amount", "payment_amount"
    )
    return no_payment.unionByName(orphan).unionByName(amount).unionByName(status)


def quote_amount(target_price, current_price, using_end, as_of) -> tuple:
    """Expressions (expired, days, amount) of the upgrade price of a plan at ``as_of``.

    No period or an ended one (before ``as_of``) pays the list price.
    Otherwise whole days left (truncated) are prorated over 30 days of the
    current price, rounded half away from zero, and the upgrade fee is added.
    """
    t = as_of if isinstance(as_of, Column) else wall_clock(as_of)
    expired = using_end.isNull() | (using_end < t)
    days = F.when(~expired, F.timestamp_diff("DAY", t, using_end))
    # exact decimal arithmetic: days x price / 30, then half away from zero
    credit = F.round(days.cast("decimal(20,0)") * current_price.cast("decimal(20,0)") / F.lit(PRORATE_DAYS), 0)
    amount = F.when(expired, target_price).otherwise(
        (target_price - credit + F.lit(UPGRADE_FEE)).cast("long")
    )
    return expired, days.cast("long"), amount.cast("long")


def upgrade_quotes(subscriptions: DataFrame, plans: DataFrame, as_of) -> DataFrame:
    """Price of every plan for every subscriber whose current plan is known.

    The output is subscribers x plans by definition; the plan list is a
    size-checked broadcast, so each subscriber row is expanded in place.
    """
    current = bounded_broadcast(plans.select("plan_id", F.col("price").alias("_cur")), MAX_DIMENSION_ROWS)
    targets = bounded_broadcast(
        plans.select(F.col("plan_id").alias("_target"), F.col("price").alias("_tp")), MAX_DIMENSION_ROWS
    )
    subs = subscriptions.select("user_id", "plan_id", "using_end").join(current, "plan_id", "inner")
    pairs = subs.join(targets, how="cross")
    expired, days, amount = quote_amount(F.col("_tp"), F.col("_cur"), F.col("using_end"), as_of)
    return pairs.select(
        "user_id", F.col("_target").alias("plan_id"), expired.alias("expired"), days.alias("days"), amount.alias("amount")
    )
