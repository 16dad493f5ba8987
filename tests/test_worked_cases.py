"""Small hand-built inputs with boundaries, nulls, repeats and ties.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cinelake.operators import accounts, billing, catalog, changes, orders, reports, views
from cinelake.sources import schema

T0 = dt.datetime(2024, 1, 20, 12, 0, 0)


def frame(spark, name, rows):
    """A DataFrame of a table schema from partial rows (missing columns are null)."""
    st = schema(name)
    full = [tuple(r.get(f.name) for f in st.fields) for r in rows]
    return spark.createDataFrame(full, st)


def test_daily_revenue_bounds_and_gaps(spark):
    o = frame(spark, "order_history", [
        {"id": 1, "status": "PAID", "amount": 100, "paid_at": dt.datetime(2024, 1, 1, 0, 0, 0)},
        {"id": 2, "status": "PAID", "amount": 50, "paid_at": dt.datetime(2024, 1, 3, 23, 59, 59)},
        {"id": 3, "status": "PENDING", "amount": 70, "paid_at": dt.datetime(2024, 1, 2)},
        {"id": 4, "status": "paid", "amount": 9, "paid_at": dt.datetime(2024, 1, 2)},
        {"id": 5, "status": "PAID", "amount": -5, "paid_at": dt.datetime(2024, 1, 3, 1)},
        {"id": 6, "status": "PAID", "amount": 5, "paid_at": dt.datetime(2024, 1, 4, 0, 0, 0)},
        {"id": 7, "status": "PAID", "amount": 5, "paid_at": None},
    ])
    rows = reports.daily_revenue(o, "2024-01-01", "2024-01-03").collect()
    assert [(r.report_date, r.revenue) for r in rows] == [("2024-01-01", 100), ("2024-01-03", 45)]


def test_user_count_and_dashboard(spark):
    users = frame(spark, "users", [{"user_id": i, "role": r} for i, r in enumerate(["admin", "manager", "customer", None])])
    movies = frame(spark, "movies", [
        {"id": 1, "movie_id": "a", "name": "A"}, {"id": 2, "movie_id": "a2", "name": "A"},
        {"id": 3, "movie_id": "b", "name": "B"}, {"id": 4, "movie_id": None, "name": "C"},
    ])
    eps = frame(spark, "episodes", [
        {"movie_id": "a", "episode_number": 1, "views": 5}, {"movie_id": "a2", "episode_number": 1, "views": 7},
        {"movie_id": "x", "episode_number": 1, "views": 3},
    ])
    o = frame(spark, "order_history", [{"id": 1, "status": "PENDING", "amount": 10}])
    row = reports.revenue_dashboard(o, users, movies, eps).collect()[0]
    assert row.total_users == 2 and row.total_movies == 3 and row.total_orders == 0
    assert row.total_revenue is None
    assert [(t.name, t.total_views) for t in row.top_views] == [("A", 12)]


def test_ratings_ignore_inactive_and_null(spark):
    c = frame(spark, "comments", [
        {"id": 1, "movie_id": "m", "rating": 5.0, "is_active": True},
        {"id": 2, "movie_id": "m", "rating": 4.0, "is_active": True},
        {"id": 3, "movie_id": "m", "rating": 1.0, "is_active": False},
        {"id": 4, "movie_id": "m", "rating": None, "is_active": True},
    ])
    assert catalog.movie_ratings(c).collect()[0].rating == 4.5


def test_pages_of_31_rows(spark):
    o = frame(spark, "order_history", [{"id": i, "user_id": 1, "created_at": T0 + dt.timedelta(minutes=i)} for i in range(1, 32)])
    for page, n in [(0, 15), (3, 1), (4, 0)]:
        rows = orders.paginate_orders(o, page).collect()
        assert len(rows) == n
        assert all(r.pages == 3 and r.total == 31 for r in rows)
    with pytest.raises(ValueError):
        orders.paginate_orders(o, -1)
    mine = orders.user_orders(o).collect()
    assert sorted((r.position, r.page, r.pages) for r in mine)[0] == (1, 1, 3)
    newest = min(mine, key=lambda r: r.position)
    assert newest.id == 31


def test_top_titles_and_most_seen(spark):
    movies = frame(spark, "movies", [
        {"id": 1, "movie_id": "a1", "name": "A"}, {"id": 2, "movie_id": "a2", "name": "A"},
        {"id": 3, "movie_id": "b", "name": "B"},
    ])
    eps = frame(spark, "episodes", [
        {"movie_id": "a1", "episode_number": 1, "views": 5}, {"movie_id": "a2", "episode_number": 1, "views": 7},
        {"movie_id": "orphan", "episode_number": 1, "views": 3},
    ])
    assert [(r.rank, r.name, r.total_views) for r in catalog.top_movies(movies, eps).collect()] == [(1, "A", 12)]
    ranked = catalog.most_seen_movies(movies, eps, descending=True).orderBy("rank").collect()
    assert [(r.id, r.views) for r in ranked] == [(2, 7), (1, 5), (None, 3), (3, 0)]
    asc = catalog.most_seen_movies(movies, eps, name="a").orderBy("rank").collect()
    assert [(r.id, r.views, r.rank) for r in asc] == [(1, 5, 1), (2, 7, 2)]


def test_labels_ordered_and_distinct(spark):
    cats = frame(spark, "categories", [
        {"id": 1, "name": "Action", "name_vi": "Z"}, {"id": 2, "name": "Drama", "name_vi": "C"},
        {"id": 3, "name": "Sci_Fi", "name_vi": "K"},
    ])
    movies = frame(spark, "movies", [
        {"id": 1, "movie_id": "m1", "categories": ["drama", "action", "drama", "zzz"]},
        {"id": 2, "movie_id": "m2", "categories": []},
        {"id": 3, "movie_id": "m3", "categories": None},
        {"id": 4, "movie_id": "m4", "categories": ["sci-fi", "SCI-FI"]},
    ])
    got = {r.id: (r.labels_ordered, r.labels_distinct) for r in catalog.localize_categories(movies, cats).collect()}
    assert got[1] == (["Z", "C", "C", None], ["C", "Z", None])
    assert got[2] == ([None], [None]) and got[3] == ([None], [None])
    assert got[4] == (["K", "K"], ["K"])


def test_search_filters(spark):
    cats = frame(spark, "categories", [{"id": 1, "name": "Drama", "name_vi": "C"}])
    movies = frame(spark, "movies", [
        {"id": 1, "movie_id": "m1", "name": "Tình Yêu", "publish_year": "2001", "categories": ["Action", "Drama"], "is_premium": True},
        {"id": 2, "movie_id": "m2", "name": "TÌNH 100%", "publish_year": "2001", "categories": None, "is_premium": False},
        {"id": 3, "movie_id": "m3", "name": "Other", "publish_year": " 2001", "categories": ["Drama"], "is_premium": False},
    ])
    empty_e = frame(spark, "episodes", [])
    empty_c = frame(spark, "comments", [])

    def ids(**kw):
        return sorted(r.id for r in catalog.search_movies(movies, empty_e, empty_c, cats, **kw).collect())

    assert ids(tags=["Drama"]) == [1, 3]
    assert ids(tags=["drama"]) == []
    assert ids(tags=["Drama", "Horror"]) == []
    assert ids(name="tình") == [1, 2]
    assert ids(name="100%") == [2]
    assert ids(year="2001") == [1, 2]
    assert ids(premium=False) == [2, 3]
    row = catalog.search_movies(movies, empty_e, empty_c, cats, tags=["Drama"]).where("id = 1").collect()[0]
    assert (row.views, row.rating, row.labels) == (0, 0.0, [None, "C"])


def test_required_fields_and_title_keys(spark):
    movies = frame(spark, "movies", [
        {"id": 1, "movie_id": "datrungphuongnam2", "name": "Đất Rừng Phương Nam 2", "description": "", "publisher": " ",
         "publish_year": "2023", "categories": ["Drama"], "type": "single", "is_premium": False},
        {"id": 2, "movie_id": "yeu,lannua", "name": "Yêu, Lần Nữa!", "description": "d", "publisher": "p",
         "publish_year": None, "categories": [], "type": "series", "is_premium": None},
        {"id": 3, "movie_id": "", "name": "千と千尋", "description": "d", "publisher": "p", "publish_year": "1",
         "categories": ["x"], "type": "single", "is_premium": True},
        {"id": 4, "movie_id": "", "name": "É decomposed", "description": "d", "publisher": "p", "publish_year": "1",
         "categories": ["x"], "type": "single", "is_premium": True},
    ])
    got = {r.id: r for r in catalog.check_movies(movies).collect()}
    assert got[1].missing == ["description"] and got[1].key == "datrungphuongnam2" and got[1].key_matches
    assert got[2].missing == ["publish_year", "categories", "is_premium"] and got[2].key == "yeu,lannua"
    assert got[3].key == "" and got[3].key_matches and got[3].collisions == 2
    assert got[4].key == "edecomposed"


def test_premium_refresh_boundary(spark):
    users = frame(spark, "users", [{"user_id": 1, "is_premium": True}, {"user_id": 2, "is_premium": False}, {"user_id": 3, "is_premium": False}])
    subs = frame(spark, "subscriptions", [
        {"user_id": 1, "plan_id": "P1", "is_active": True, "using_end": T0},
        {"user_id": 2, "plan_id": "P1", "is_active": True, "using_end": T0 + dt.timedelta(seconds=1)},
    ])
    report, _, new_subs = accounts.refresh_premium(users, subs, T0)
    got = {r.user_id: (r.is_premium, r.plan_id, r.changed) for r in report.collect()}
    assert got == {1: (False, "FREE", True), 2: (True, "P1", True), 3: (False, None, False)}
    assert {r.user_id: r.using_end for r in new_subs.collect()}[1] == T0


def test_quotes(spark):
    plans = frame(spark, "plans", [
        {"plan_id": "A", "price": 49000}, {"plan_id": "B", "price": 98000}, {"plan_id": "C", "price": 196000},
    ])
    subs = frame(spark, "subscriptions", [
        {"user_id": 1, "plan_id": "A", "using_end": T0 + dt.timedelta(days=10, hours=23)},
        {"user_id": 2, "plan_id": "C", "using_end": T0 + dt.timedelta(days=29)},
        {"user_id": 3, "plan_id": "A", "using_end": T0 - dt.timedelta(seconds=1)},
        {"user_id": 4, "plan_id": "A", "using_end": T0},
        {"user_id": 5, "plan_id": "GONE", "using_end": None},
    ])
    q = {(r.user_id, r.plan_id): (r.expired, r.days, r.amount) for r in orders.upgrade_quotes(subs, plans, T0).collect()}
    assert q[(1, "B")] == (False, 10, 91667)
    assert q[(2, "A")] == (False, 29, -130467)
    assert q[(3, "B")] == (True, None, 98000)
    assert q[(4, "B")] == (False, 0, 108000)
    assert not any(k[0] == 5 for k in q)


def test_usd_rounding():
    assert billing.usd_amount(99000) == Decimal("3.96")
    assert billing.usd_amount(312000) == Decimal("12.5")
    assert billing.usd_amount(-130467) == Decimal("-5.22")
    assert billing.usd_amount(0) == 0


def test_view_counting_is_idempotent(spark):
    eps = frame(spark, "episodes", [
        {"movie_id": "m", "episode_number": 1, "episode_id": "m_1", "views": 10},
        {"movie_id": "d", "episode_number": 1, "episode_id": "d_1", "views": 0},
        {"movie_id": "d", "episode_number": 1, "episode_id": "d_1b", "views": 0},
    ])
    ev = frame(spark, "watch_events", [
        {"event_id": 1, "ts": T0, "user_id": 1, "movie_id": "m", "episode_number": 1},
        {"event_id": 1, "ts": T0, "user_id": 1, "movie_id": "m", "episode_number": 1},
        {"event_id": 3, "ts": T0 - dt.timedelta(hours=1), "user_id": 1, "movie_id": "m", "episode_number": 1},
        {"event_id": 4, "ts": T0 + dt.timedelta(hours=1), "user_id": 2, "movie_id": "m", "episode_number": 1},
        {"event_id": 5, "ts": T0, "user_id": 2, "movie_id": "d", "episode_number": 1},
        {"event_id": 6, "ts": T0, "user_id": None, "movie_id": "m", "episode_number": 1},
    ])
    fresh = views.new_views(ev, eps)
    report, _ = views.count_views(fresh, eps)
    rows = report.collect()
    assert [(r.movie_id, r.new_views, r.views, r.modified_at) for r in rows] == [("m", 2, 12, T0 + dt.timedelta(hours=1))]
    history = views.history_rows(fresh)
    again = views.new_views(ev, eps, history)
    assert again.count() == 0


def test_checkout_reuse_window(spark):
    plans = frame(spark, "plans", [{"plan_id": "P", "price": 1000}])
    subs = frame(spark, "subscriptions", [{"user_id": 1, "plan_id": "P", "using_end": None}])
    log = frame(spark, "request_log", [
        {"event_id": i + 1, "ts": T0 + dt.timedelta(seconds=s), "kind": "checkout", "user_id": 1, "plan_id": "P", "ip": "x"}
        for i, s in enumerate([0, 8, 9, 17])
    ] + [{"event_id": 9, "ts": T0, "kind": "checkout", "user_id": 1, "plan_id": "NOPE", "ip": "x"}])
    empty_o = frame(spark, "order_history", [])
    empty_p = frame(spark, "vnpay_payments", [])
    m = billing.Merchant("k", "T", "https://pay.example/p", "https://ret.example/r")
    report, new_orders, new_pay = billing.checkout_run(log, empty_o, empty_p, subs, plans, m)
    got = {r.event_id: r.outcome for r in report.collect()}
    assert got == {1: "new", 2: "reused", 3: "replaced", 4: "reused", 9: "no_plan"}
    assert new_orders.count() == 1 and new_pay.count() == 1


def test_checkouts_and_captures_without_a_user_stand_alone(spark):
    plans = frame(spark, "plans", [{"plan_id": "P", "price": 165}])
    subs = frame(spark, "subscriptions", [{"user_id": 1, "plan_id": "P", "is_active": True, "using_end": T0 + dt.timedelta(days=1)}])
    log = frame(spark, "request_log", [
        {"event_id": i, "ts": T0 + dt.timedelta(seconds=20 * i), "kind": "checkout", "plan_id": "P", "ip": "x"} for i in range(3)
    ])
    old = frame(spark, "order_history", [{"id": 1, "order_id": "O", "payment_id": "A", "plan_id": "P", "status": "PENDING", "created_at": T0}])
    m = billing.Merchant("k", "T", "https://pay.example/p", "https://ret.example/r")
    report, orders_, _ = billing.checkout_run(log, old, frame(spark, "vnpay_payments", []), subs, plans, m)
    assert [r.outcome for r in report.collect()] == ["new"] * 3 and orders_.count() == 4
    captures = frame(spark, "request_log", [
        {"event_id": 1, "ts": T0, "kind": "paypal_capture", "user_id": 1, "plan_id": "P"},
        {"event_id": 2, "ts": T0, "kind": "paypal_capture", "plan_id": "P"},
        {"event_id": 3, "ts": T0, "kind": "paypal_capture", "plan_id": None},
    ])
    report, *_ = billing.book_paypal_captures(captures, subs, plans, old)
    # a credit of 5.5 rounds away from zero
    assert {r.event_id: (r.status, r.amount) for r in report.collect()} == {1: ("paid", 165 - 6 + 10_000), 2: ("paid", None), 3: ("no_plan", None)}


def test_purchases_keep_running_periods(spark):
    subs = frame(spark, "subscriptions", [{"user_id": 1, "plan_id": "FREE", "is_active": True}])
    buys = spark.createDataFrame(
        [(1, "P1", T0, 1), (1, "P2", T0 + dt.timedelta(days=10), 2), (1, "P1", T0 + dt.timedelta(days=31), 3), (7, "P1", T0, 4)],
        "user_id long, plan_id string, ts timestamp_ntz, event_id long",
    )
    rows = billing.apply_purchases(subs, buys).collect()
    assert [(r.user_id, r.plan_id, r.using_start, r.using_end) for r in rows] == [
        (1, "P1", T0 + dt.timedelta(days=31), T0 + dt.timedelta(days=61))
    ]


def test_settlement_codes(spark):
    orders_ = frame(spark, "order_history", [
        {"id": 1, "payment_id": "A", "status": "PENDING", "amount": 100},
        {"id": 2, "payment_id": "B", "status": "PAID", "amount": 100},
    ])
    pays = frame(spark, "vnpay_payments", [{"payment_id": "A", "amount": 100}, {"payment_id": "B", "amount": 100},
                                           {"payment_id": "C", "amount": 100}])
    plans = frame(spark, "plans", [{"plan_id": "P"}])
    cb = spark.createDataFrame(
        [
            (1, T0, "A", Decimal("99.00"), False, "00", "P"),   # bad signature and amount: 97
            (2, T0, "C", Decimal("100.00"), True, "00", "P"),   # no order: 01
            (3, T0, "A", Decimal("99.00"), True, "00", "P"),    # amount: 04
            (4, T0, "B", Decimal("100.00"), True, "00", "P"),   # already paid: 02
            (5, T0, "A", Decimal("100.00"), True, "24", "P"),   # declined: 00, not settled
            (6, T0, "A", Decimal("100.00"), True, "00", "Q"),   # unknown plan: 02
            (7, T0, "A", Decimal("100.00"), True, "00", "P"),   # settles
            (8, T0, "A", Decimal("100.00"), True, "00", "P"),   # replay: 02
        ],
        "event_id long, ts timestamp_ntz, payment_id string, amount decimal(20,2), signature_ok boolean, "
        "response_code string, plan_id string",
    ).withColumn("user_id", F.lit(1).cast("long"))
    for c in ("paid_at",):
        cb = cb.withColumn(c, F.lit(T0))
    for c in ("gateway_id", "card_type", "bank_code", "trans_status"):
        cb = cb.withColumn(c, F.lit(None).cast("string"))
    got = {r.event_id: (r.code, r.settled) for r in billing.settle_callbacks(cb, orders_, pays, plans).collect()}
    assert got == {1: ("97", False), 2: ("01", False), 3: ("04", False), 4: ("02", False), 5: ("00", False),
                   6: ("02", False), 7: ("00", True), 8: ("02", False)}


def test_plan_edits_respect_priorities(spark):
    plans = frame(spark, "plans", [
        {"id": 1, "plan_id": "A", "name": "a", "price": 1, "priority": 1},
        {"id": 2, "plan_id": "B", "name": "b", "price": 2, "priority": 2},
    ])
    edits = spark.createDataFrame(
        [
            (1, T0, "A", "a2", 10, 2),                              # B holds 2: refused
            (2, T0 + dt.timedelta(seconds=1), "B", "b2", 20, 2),   # own priority: accepted
            (3, T0 + dt.timedelta(seconds=2), "A", "a3", 30, 5),   # free: accepted
            (4, T0 + dt.timedelta(seconds=3), "B", "b3", 40, 5),   # A claimed 5 first: refused
            (5, T0, "Z", "z", 1, 9),                               # unknown plan
        ],
        "event_id long, ts timestamp_ntz, plan_id string, name string, price long, priority int",
    )
    for c, t in (("base_price", "long"), ("duration_days", "int"), ("quality", "string"), ("max_connections", "int"), ("has_ads", "boolean")):
        edits = edits.withColumn(c, F.lit(None).cast(t))
    report, new = changes.update_plans(edits, plans)
    assert {r.event_id: r.status for r in report.collect()} == {
        1: "refused", 2: "accepted", 3: "accepted", 4: "refused", 5: "unknown_plan"}
    assert {r.plan_id: (r.name, r.price, r.priority) for r in new.collect()} == {"A": ("a3", 30, 5), "B": ("b2", 20, 2)}


def test_signup_conflicts_chain(spark):
    users = frame(spark, "users", [{"user_id": 5, "username": "taken", "email": "t@x"}])
    log = frame(spark, "request_log", [
        {"event_id": 1, "ts": T0, "kind": "signup", "username": "a", "display_name": "A", "email": "a@x", "phone": "1"},
        {"event_id": 2, "ts": T0, "kind": "signup", "username": "a", "display_name": "A", "email": "b@x", "phone": "1"},
        {"event_id": 3, "ts": T0, "kind": "signup", "username": "c", "display_name": "C", "email": "a@x", "phone": "1"},
        {"event_id": 4, "ts": T0, "kind": "signup", "username": "taken", "display_name": "T", "email": "n@x", "phone": "1"},
        {"event_id": 5, "ts": T0, "kind": "signup", "username": "d", "display_name": "", "email": "d@x", "phone": "1"},
        {"event_id": 6, "ts": T0, "kind": "signup", "username": "A", "display_name": "A", "email": "t@x", "phone": " "},
    ])
    report, new_users, sess, toks, subs = changes.register_accounts(log, users)
    assert {r.event_id: r.status for r in report.collect()} == {
        1: "accepted", 2: "username_taken", 3: "email_taken", 4: "username_taken", 5: "missing", 6: "email_taken"}
    assert new_users.count() == 1 and sess.count() == 1 and toks.count() == 2 and subs.count() == 1


def test_generic_snapshot_changes(spark):
    eps = frame(spark, "episodes", [
        {"movie_id": "m", "episode_number": 1, "name": "one", "path": "p1", "views": 3},
        {"movie_id": "m", "episode_number": 2, "name": "two", "path": "p2", "views": 4},
    ])
    added = changes.append_rows(eps, spark.createDataFrame([("m", 3, "three")], "movie_id string, episode_number int, name string"),
                                {"views": 0, "path": "none"})
    assert {(r.episode_number, r.views, r.path) for r in added.collect()} == {(1, 3, "p1"), (2, 4, "p2"), (3, 0, "none")}
    edits = spark.createDataFrame(
        [("m", 1, "uno", None, 2), ("m", 1, "first", "q1", 1), ("x", 9, "ghost", None, 1)],
        "movie_id string, episode_number int, name string, path string, seq int",
    )
    upd = changes.apply_updates(eps, edits, ["movie_id", "episode_number"], order=["seq"], keep_if_null=("path",))
    assert {(r.episode_number, r.name, r.path) for r in upd.collect()} == {(1, "uno", "p1"), (2, "two", "p2")}
    gone = changes.delete_rows(eps, spark.createDataFrame([("m", 2)], "movie_id string, episode_number int"), ["movie_id", "episode_number"])
    assert [r.episode_number for r in gone.collect()] == [1]
    assert changes.filter_rows(eps, movie_id="m", episode_number=None).count() == 2
    assert changes.filter_rows(eps, movie_id="m", episode_number=2).count() == 1


def test_generic_paginate_and_scalars(spark):
    from cinelake.functions.ordering import paginate

    rows = spark.createDataFrame([(i % 2, i) for i in range(31)], "g int, id long")
    page3 = paginate(rows, [F.col("id")], page=3)
    assert [r.id for r in page3.orderBy("id").collect()] == [30]
    assert {(r.total, r.pages) for r in page3.collect()} == {(31, 3)}
    per = paginate(rows, [F.col("id").desc()], page=1, size=15, per=["g"]).collect()
    assert len(per) == 30 and {(r.g, r.pages) for r in per} == {(0, 2), (1, 1)}
    assert paginate(rows, [F.col("id")], page=4).count() == 0
    o = frame(spark, "order_history", [{"id": 1, "status": "PAID", "amount": 7}, {"id": 2, "status": "PENDING", "amount": 5}])
    assert reports.total_revenue(o).first().total_revenue == 7
    users = frame(spark, "users", [{"user_id": i, "role": r} for i, r in enumerate(["admin", "manager", "customer", None])])
    assert reports.user_count(users).first().total_users == 2


def test_wall_clock_literals_ignore_zones(spark):
    from cinelake.functions.text import wall_clock

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Ho_Chi_Minh")
        row = spark.range(1).select(wall_clock(T0).alias("t"), wall_clock(dt.date(2024, 1, 3)).alias("d")).first()
        assert (row.t, row.d) == (T0, dt.datetime(2024, 1, 3))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_viewing_session_gaps(spark):
    base = dt.datetime(2024, 1, 1, 0, 0, 0)
    offsets = [  # minutes after base for user 1; 30 minutes or more apart starts a session
        0, 29, 59, 89.99, 119.99, 150, 150, 400, 429.9999,
    ]
    rows = [
        {"event_id": i + 1, "ts": base + dt.timedelta(minutes=m), "user_id": 1, "movie_id": "m", "episode_number": i % 2}
        for i, m in enumerate(offsets)
    ] + [{"event_id": 99, "ts": base, "user_id": 2, "movie_id": None, "episode_number": None},
         {"event_id": 99, "ts": base, "user_id": 2, "movie_id": None, "episode_number": None}]
    got = sorted(
        (r.user_id, r.session_start, r.session_end, r.requests, r.movies, r.episodes)
        for r in views.viewing_sessions(frame(spark, "watch_events", rows)).collect()
    )
    def at(m):
        return base + dt.timedelta(minutes=m)

    assert got == [
        (1, at(0), at(29), 2, 1, 2),
        (1, at(59), at(59), 1, 1, 1),  # exactly 30 minutes after the previous request
        (1, at(89.99), at(89.99), 1, 1, 1),
        (1, at(119.99), at(119.99), 1, 1, 1),
        (1, at(150), at(150), 2, 1, 2),  # two requests at the same instant
        (1, at(400), at(429.9999), 2, 1, 2),
        (2, at(0), at(0), 1, 0, 0),  # a redelivered copy counts once
    ]


def test_viewing_sessions_at_larger_scale(spark):
    from cinelake.plans import view_jobs
    from tests.conftest import sf_dir
    from tests.oracle import diff, duck, rows_of_duck, rows_of_spark

    base = sf_dir("0.1")
    _, want = rows_of_duck(duck(base), view_jobs.VIEWING_SESSIONS_SQL)
    assert not diff(rows_of_spark(view_jobs.viewing_sessions(spark, base)), want)


def test_pages_carry_positions_and_totals(spark):
    o = frame(spark, "order_history", [{"id": i, "user_id": 1, "status": "PAID", "amount": i} for i in range(1, 48)])
    page = [(r.id, r.position, r.pages, r.total) for r in orders.paginate_orders(o, 3).orderBy("id").collect()]
    assert page == [(i, i, 4, 47) for i in range(31, 46)]


def test_a_freed_priority_can_be_taken(spark):
    plans = frame(spark, "plans", [{"id": 1, "plan_id": "A", "priority": 1}, {"id": 2, "plan_id": "B", "priority": 2}])
    edits = spark.createDataFrame([(1, T0, "A", 5), (2, T0 + dt.timedelta(seconds=1), "B", 1)], "event_id long, ts timestamp_ntz, plan_id string, priority int")
    report, new = changes.update_plans(edits, plans)
    assert {r.event_id: r.status for r in report.collect()} == {1: "accepted", 2: "accepted"}
    assert {r.plan_id: r.priority for r in new.collect()} == {"A": 5, "B": 1}
