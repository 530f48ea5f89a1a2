"""Structured Streaming jobs that keep warehouse tables up to date as raw rows arrive in an inbox directory.

Each ``start_*`` function runs one job on an :class:`~curul.streaming.inbox.Inbox`. Each ``stream_*`` function
backfills the same job from the archived raw table and returns the stored result.

A micro-batch appends only its changes, so its cost scales with the batch size rather than the table size. Where later
rows supersede earlier ones, a ``stored_*`` function merges them on read.
"""
