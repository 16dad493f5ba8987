"""Reference SQL (DuckDB dialect) by query name.

Each statement reads the tables as views under their own names and states
what the job's default run returns. The statements live beside their jobs;
this module only indexes them.
"""

from cinelake.plans import account_jobs, catalog_jobs, change_jobs, request_jobs, revenue_jobs, view_jobs

ORACLE_SQL: dict[str, str] = {
    "apply_account_states": change_jobs.APPLY_ACCOUNT_STATES_SQL,
    "apply_comment_edits": change_jobs.APPLY_COMMENT_EDITS_SQL,
    "livestream_directory": change_jobs.LIVESTREAM_DIRECTORY_SQL,
    "related_movies": view_jobs.RELATED_MOVIES_SQL,
    "continue_watching": view_jobs.CONTINUE_WATCHING_SQL,
    "viewer_retention": view_jobs.VIEWER_RETENTION_SQL,
    "daily_revenue": revenue_jobs.DAILY_REVENUE_SQL,
    "revenue_dashboard": revenue_jobs.REVENUE_DASHBOARD_SQL,
    "plan_subscriber_counts": revenue_jobs.PLAN_SUBSCRIBER_COUNTS_SQL,
    "user_orders": revenue_jobs.USER_ORDERS_SQL,
    "paginate_orders": revenue_jobs.PAGINATE_ORDERS_SQL,
    "payment_details": revenue_jobs.PAYMENT_DETAILS_SQL,
    "order_payment_consistency": revenue_jobs.ORDER_PAYMENT_CONSISTENCY_SQL,
    "upgrade_quotes": revenue_jobs.UPGRADE_QUOTES_SQL,
    "localize_categories": catalog_jobs.LOCALIZE_CATEGORIES_SQL,
    "publish_movie_catalog": catalog_jobs.PUBLISH_MOVIE_CATALOG_SQL,
    "movie_detail": catalog_jobs.MOVIE_DETAIL_SQL,
    "search_movies": catalog_jobs.SEARCH_MOVIES_SQL,
    "most_seen_movies": catalog_jobs.MOST_SEEN_MOVIES_SQL,
    "top_movies": catalog_jobs.TOP_MOVIES_SQL,
    "orphaned_catalog_rows": catalog_jobs.ORPHANED_CATALOG_ROWS_SQL,
    "movie_engagement_summary": catalog_jobs.MOVIE_ENGAGEMENT_SUMMARY_SQL,
    "ingest_catalog": catalog_jobs.INGEST_CATALOG_SQL,
    "subscriber_profiles": account_jobs.SUBSCRIBER_PROFILES_SQL,
    "refresh_premium_flags": account_jobs.REFRESH_PREMIUM_FLAGS_SQL,
    "user_directory": account_jobs.USER_DIRECTORY_SQL,
    "ingest_watch_events": view_jobs.INGEST_WATCH_EVENTS_SQL,
    "count_episode_views": view_jobs.COUNT_EPISODE_VIEWS_SQL,
    "validate_requests": request_jobs.VALIDATE_REQUESTS_SQL,
    "stream_request_validation": request_jobs.VALIDATE_REQUESTS_SQL,
    "register_accounts": request_jobs.REGISTER_ACCOUNTS_SQL,
    "admit_comments": request_jobs.ADMIT_COMMENTS_SQL,
    "soft_delete_comments": request_jobs.SOFT_DELETE_COMMENTS_SQL,
    "apply_profile_edits": request_jobs.APPLY_PROFILE_EDITS_SQL,
    "monthly_plan_revenue": revenue_jobs.MONTHLY_PLAN_REVENUE_SQL,
    "daily_watch_activity": view_jobs.DAILY_WATCH_ACTIVITY_SQL,
    "viewing_sessions": view_jobs.VIEWING_SESSIONS_SQL,
    "episode_drop_off": view_jobs.EPISODE_DROP_OFF_SQL,
    "paywall_conversions": view_jobs.PAYWALL_CONVERSIONS_SQL,
}
