"""Structured Streaming jobs.

Each job takes a streaming DataFrame and a checkpoint location and returns a ``DataStreamWriter``,
so the caller sets the trigger and starts the query. Writes are idempotent: a micro-batch replayed
after a failure leaves the tables as if it had run once.
"""
