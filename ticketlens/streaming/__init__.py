"""Structured Streaming jobs over incoming feeds.

Each job takes streaming DataFrames and a store and returns a ``DataStreamWriter``, on which the caller
sets the checkpoint and trigger. No job uses a watermark, since late data must never be dropped.
Long-lived state is persisted in the store, where it can grow without bound.
"""
