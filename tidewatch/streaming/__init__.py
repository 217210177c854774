"""Continuous jobs on Structured Streaming.

Sources are file streams (Parquet folders of lines, readings or topic rows; the
Kafka source where available).  Most jobs reduce each micro-batch to partial
results (window counts, session fragments, parsed rows) with ``foreachBatch`` and
merge those when the result is read, so rows that arrive late by any amount count.
The threshold monitor, the sequence detector and the burst detector keep state in
Spark instead and give out final results as time passes.  A replayed batch after a
restart overwrites its own folder, so results are exactly once.
"""
