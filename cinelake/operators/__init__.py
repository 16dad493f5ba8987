"""DataFrame operators, grouped by business area.

Every operator takes DataFrames (plus plain parameters) and returns lazy
DataFrames; none collects to the driver, reads the clock or draws random
values, so a job can be re-run or retried and give the same answer.
"""
