"""Structured Streaming jobs.

Every ``start_*`` function takes a streaming DataFrame, a store and a ``StreamRun``, and returns
the queries it started. Use ``runner.await_all`` to wait for them to terminate.
"""
