"""cinelake: Spark-native data jobs for a subscription video service.

The package turns the tables of a video-on-demand site (catalog, accounts,
plans, orders, gateway rows and raw request logs) into whole-table and
streaming jobs: catalog listings and search, engagement and revenue reports,
subscription pricing, payment reconciliation and per-user state machines.

Layout:
    sources    typed schemas, table and stream readers, sinks
    functions  column-expression helpers (title keys, URL codec, HMAC, ids)
    operators  DataFrame operators, one module per business area
    plans      jobs of (spark, base_dir) that bind tables to operators
    streaming  Structured Streaming forms of the event jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
