"""Structured Streaming jobs that incrementally update stored tables.

Each job has two entry points. ``keep_*`` starts it on any streaming DataFrame and returns the
running query. ``stream_*`` replays a stored table through it and returns the final result, which
is used for backfills and for validating the job against its batch counterpart.

No job uses a watermark, because late data is never dropped. Results are independent of
micro-batch boundaries and restarts.
"""
