"""Structured Streaming queries that reuse the batch transformations unchanged.

Each ``start_*`` function takes a streaming DataFrame and a dedicated folder, and returns the
running query. With ``every``, it triggers at that interval until stopped; otherwise it processes
the available data and terminates. When restarted on the same folder, it resumes from its checkpoint
without losing or duplicating rows. The matching ``read_*`` function returns the result at any time.
"""
