"""Structured Streaming versions of the jobs: results kept current as rows arrive.

Aggregations keep their state in Spark's state store, run in ``update``
mode and write each micro-batch's changed rows through an idempotent sink;
appends go to Spark's exactly-once file sink. Progress lives in a
checkpoint folder, so a stopped job resumes without losing or repeating rows.
"""
