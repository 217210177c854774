"""tidewatch: metric and event monitoring on Spark DataFrames and Structured Streaming.

Every job is a function from DataFrames to a DataFrame, so the same code runs on a
batch table and, where Spark allows it, on a stream.  Transport (topics, files)
lives in :mod:`tidewatch.sources`, column expressions in
:mod:`tidewatch.functions`, reusable relational operators in
:mod:`tidewatch.operators`, end-to-end jobs over stored tables in
:mod:`tidewatch.plans` and continuous jobs in :mod:`tidewatch.streaming`.
"""

__all__ = ["session"]
