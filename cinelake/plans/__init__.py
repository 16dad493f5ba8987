"""Jobs: each binds the tables under a base folder to an operator.

A job function takes ``(spark, base_dir, **parameters)`` and returns the
job's result as a lazy DataFrame. Jobs that also maintain tables have a
``run_*`` form that takes output folders and writes them.
"""
