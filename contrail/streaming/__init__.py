"""Continuously maintained variants of the reports, on Structured Streaming.

Each query keeps its running state in Spark's checkpointed state store and
writes through ``foreachBatch`` into a ``TableStore`` table tagged by batch id,
so a replayed micro-batch after a restart is applied once.
"""
