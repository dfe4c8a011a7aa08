"""Structured Streaming jobs for the change feeds and incoming files.

Late messages must never be dropped, so a watermark cannot be used to bound a state store. The jobs keep their
state in tables instead: `foreachBatch` aggregates each micro-batch and merges it into a table. This also preserves
adaptive query execution (AQE) and its skew handling, which Spark disables in stateful queries.
"""
