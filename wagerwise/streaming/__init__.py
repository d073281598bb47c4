"""Structured Streaming jobs that keep the ledger, aggregates and odds current.

Every job reads a landing folder of Parquet files with a declared schema and
applies each micro-batch with ``foreachBatch`` as an idempotent keyed upsert
(see ``wagerwise.operators.upsert``).  Progress is checkpointed, and because
reapplying a micro-batch changes nothing, a restart after a failure or a stop
resumes without loss or duplicates.
"""
