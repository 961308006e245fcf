"""Structured Streaming ingestion of landed feeds.

Each micro-batch reduces its rows to the earliest candidate per key and
writes them to an epoch folder (overwritten if the epoch is replayed).  The
stored tables are the earliest candidate per key over all epochs, a merge
that is associative and idempotent: any batch boundaries, a replay after a
restart, or a different arrival order give the same tables as the batch load.
"""
