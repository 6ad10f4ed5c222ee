"""Structured Streaming jobs that incrementally update tables in a store.

Each function starts and returns a query. With ``every=None`` the query processes all available
data and stops; with a trigger interval such as ``"30 seconds"`` it keeps running. In both modes
it resumes from its checkpoint and applies each micro-batch exactly once.
"""
