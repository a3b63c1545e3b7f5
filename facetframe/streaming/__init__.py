"""Structured Streaming jobs.

Rows may arrive arbitrarily late, so no watermarks are used. Per-key state lives in Spark's state store; only the job
that handles commit markers keeps a journal, because a single late marker can change the outcome for many keys.
Every batch handler is idempotent: replaying a batch after a restart never applies a change twice.
"""
