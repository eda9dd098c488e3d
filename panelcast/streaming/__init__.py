"""Structured Streaming versions of the jobs.

Rows may be duplicated or arbitrarily late, so no stream uses a watermark or drops late data. The
final tables do not depend on arrival order or batch boundaries, and restarting a stream from its
checkpoint causes no data loss or duplicates.

Functions that take a stream return an unstarted writer. Use ``runner.run_until_caught_up`` to
process the currently available data, or set your own trigger to keep the query running.
"""
