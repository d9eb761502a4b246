"""Structured Streaming jobs that keep warehouse tables up to date.

None uses a watermark: trips arrive months late and timestamps can be years in the future, so a
watermark would drop valid rows. State is bounded in other ways. State keyed by time period or
dimension lives in Spark's state store; state that grows with trip volume is persisted in tables.
Writes are idempotent, so replaying a micro-batch has no effect.
"""
