"""Revenue, order and pricing jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake.operators import orders, reports
from cinelake.plans import defaults
from cinelake.sources import Tables


def daily_revenue(spark: SparkSession, base_dir: str, start=defaults.REVENUE_START, end=defaults.REVENUE_END) -> DataFrame:
    """Paid revenue per payment date over an inclusive range, ascending."""
    return reports.daily_revenue(Tables(spark, base_dir).order_history, start, end)


def revenue_dashboard(spark: SparkSession, base_dir: str, k: int = defaults.TOP_K) -> DataFrame:
    """One dashboard row: paid revenue and orders, non-admin users, movies and the top titles."""
    t = Tables(spark, base_dir)
    return reports.revenue_dashboard(t.order_history, t.users, t.movies, t.episodes, k)


def plan_subscriber_counts(spark: SparkSession, base_dir: str, as_of=defaults.AS_OF) -> DataFrame:
    """Per subscription plan id: subscribers running, lapsed, without a period and inactive."""
    t = Tables(spark, base_dir)
    return reports.plan_subscriber_counts(t.subscriptions, t.plans, as_of)


def user_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's orders, newest first, numbered and paged."""
    return orders.user_orders(Tables(spark, base_dir).order_history)


def paginate_orders(spark: SparkSession, base_dir: str, page: int = defaults.ORDER_PAGE, size: int = orders.PAGE_SIZE) -> DataFrame:
    """One page of all orders by id with the page count and total."""
    return orders.paginate_orders(Tables(spark, base_dir).order_history, page, size)


def payment_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order with the gateway payment row its method names."""
    t = Tables(spark, base_dir)
    return orders.payment_details(t.order_history, t.vnpay_payments)


def order_payment_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Disagreements between VNPAY orders and their payment rows."""
    t = Tables(spark, base_dir)
    return orders.order_payment_consistency(t.order_history, t.vnpay_payments)


def upgrade_quotes(spark: SparkSession, base_dir: str, as_of=defaults.AS_OF) -> DataFrame:
    """Price of every plan for every subscriber with a known plan at ``as_of``."""
    t = Tables(spark, base_dir)
    return orders.upgrade_quotes(t.subscriptions, t.plans, as_of)


# Reference SQL (DuckDB) for the default runs, over the tables as views under their names.

DAILY_REVENUE_SQL = """
SELECT strftime(CAST(paid_at AS DATE), '%Y-%m-%d') AS report_date, CAST(SUM(amount) AS BIGINT) AS revenue
FROM order_history
WHERE status = 'PAID' AND paid_at IS NOT NULL
  AND CAST(paid_at AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
GROUP BY 1
ORDER BY 1
"""

REVENUE_DASHBOARD_SQL = """
WITH titles AS (
  SELECT m.name, CAST(SUM(e.views) AS BIGINT) AS total_views
  FROM movies m JOIN episodes e ON m.movie_id = e.movie_id
  GROUP BY m.name
), top AS (
  SELECT name, total_views FROM titles ORDER BY total_views DESC, name LIMIT 5
)
SELECT
  (SELECT CAST(SUM(amount) AS BIGINT) FROM order_history WHERE status = 'PAID') AS total_revenue,
  (SELECT COUNT(*) FROM users WHERE role IS NOT NULL AND role <> 'admin') AS total_users,
  (SELECT COUNT(movie_id) FROM movies) AS total_movies,
  (SELECT COUNT(*) FROM order_history WHERE status = 'PAID') AS total_orders,
  (SELECT COALESCE(list({'name': name, 'total_views': total_views} ORDER BY total_views DESC, name), [])
     FROM top) AS top_views
"""

PLAN_SUBSCRIBER_COUNTS_SQL = """
SELECT s.plan_id,
       bool_or(p.plan_id IS NOT NULL) AS known,
       COUNT(*) AS subscribers,
       COUNT(*) FILTER (WHERE s.is_active AND s.using_end > TIMESTAMP '2024-07-01 00:00:00') AS running,
       COUNT(*) FILTER (WHERE s.using_end IS NOT NULL AND s.using_end <= TIMESTAMP '2024-07-01 00:00:00') AS lapsed,
       COUNT(*) FILTER (WHERE s.using_end IS NULL) AS no_period,
       COUNT(*) FILTER (WHERE NOT s.is_active) AS inactive
FROM subscriptions s
LEFT JOIN (SELECT DISTINCT plan_id FROM plans) p ON s.plan_id = p.plan_id
GROUP BY s.plan_id
"""

USER_ORDERS_SQL = """
SELECT user_id, id, order_id, status, amount, created_at,
       row_number() OVER w AS position,
       CAST(ceil(row_number() OVER w / 15.0) AS BIGINT) AS page,
       CAST(ceil(COUNT(*) OVER (PARTITION BY user_id) / 15.0) AS BIGINT) AS pages
FROM order_history
WINDOW w AS (PARTITION BY user_id ORDER BY created_at DESC NULLS FIRST, id DESC)
"""

PAGINATE_ORDERS_SQL = """
SELECT id, order_id, user_id, status, amount, position, pages, total
FROM (
  SELECT id, order_id, user_id, status, amount,
         row_number() OVER (ORDER BY id) AS position,
         CAST(ceil(COUNT(*) OVER () / 15.0) AS BIGINT) AS pages,
         COUNT(*) OVER () AS total
  FROM order_history
)
WHERE position BETWEEN 31 AND 45
ORDER BY id
"""

PAYMENT_DETAILS_SQL = """
SELECT o.id, o.order_id, o.payment_method, o.payment_id,
       COALESCE(o.payment_method IN ('VNPAY', 'PAYPAL'), false) AS method_known,
       CASE WHEN o.payment_method = 'VNPAY' THEN v.payment_id IS NOT NULL END AS found,
       v.gateway_id, v.trans_status, v.card_type, v.bank_code, v.amount AS payment_amount
FROM order_history o
LEFT JOIN vnpay_payments v ON o.payment_method = 'VNPAY' AND v.payment_id = o.payment_id
"""

ORDER_PAYMENT_CONSISTENCY_SQL = """
WITH vn AS (SELECT payment_id, amount, status FROM order_history WHERE payment_method = 'VNPAY')
SELECT vn.payment_id, 'no_payment' AS issue, vn.amount AS order_amount, CAST(NULL AS BIGINT) AS payment_amount
FROM vn WHERE NOT EXISTS (SELECT 1 FROM vnpay_payments p WHERE p.payment_id = vn.payment_id)
UNION ALL
SELECT p.payment_id, 'orphan_payment', CAST(NULL AS BIGINT), p.amount
FROM vnpay_payments p WHERE NOT EXISTS (SELECT 1 FROM order_history o WHERE o.payment_id = p.payment_id)
UNION ALL
SELECT vn.payment_id, 'amount_mismatch', vn.amount, p.amount
FROM vn JOIN vnpay_payments p ON p.payment_id = vn.payment_id
WHERE vn.amount IS DISTINCT FROM p.amount
UNION ALL
SELECT vn.payment_id, 'status_mismatch', vn.amount, p.amount
FROM vn JOIN vnpay_payments p ON p.payment_id = vn.payment_id
WHERE (vn.status = 'PAID' AND p.trans_status IS DISTINCT FROM '00') OR (vn.status = 'PENDING' AND p.trans_status = '00')
"""

UPGRADE_QUOTES_SQL = """
WITH q AS (
  SELECT s.user_id, t.plan_id, t.price AS target, c.price AS current, s.using_end,
         (s.using_end IS NULL OR s.using_end < TIMESTAMP '2024-07-01 00:00:00') AS expired
  FROM subscriptions s
  JOIN plans c ON c.plan_id = s.plan_id
  CROSS JOIN plans t
)
SELECT user_id, plan_id, expired,
       CASE WHEN NOT expired THEN date_sub('day', TIMESTAMP '2024-07-01 00:00:00', using_end) END AS days,
       CASE WHEN expired THEN target
            ELSE CAST(target - round(date_sub('day', TIMESTAMP '2024-07-01 00:00:00', using_end) * current / 30.0) + 10000 AS BIGINT)
       END AS amount
FROM q
"""


def monthly_plan_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paid revenue and orders per payment month, plan and method."""
    return reports.monthly_plan_revenue(Tables(spark, base_dir).order_history)


MONTHLY_PLAN_REVENUE_SQL = """
SELECT strftime(paid_at, '%Y-%m') AS month, plan_id, payment_method,
       CAST(SUM(amount) AS BIGINT) AS revenue, COUNT(*) AS orders
FROM order_history
WHERE status = 'PAID' AND paid_at IS NOT NULL
GROUP BY 1, 2, 3
"""
