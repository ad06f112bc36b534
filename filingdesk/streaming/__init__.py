"""Structured Streaming jobs that update stored tables as files arrive.

These jobs do not use watermarks, because exports and edits can arrive months late and some dates
are mistyped far into the future. Late rows are never dropped, and results do not depend on arrival
order.
"""
