"""The exchange-rate pipeline, composed from the generic operators.

Feed names, Spanish column names and constants live here only.  Every plan is
keyed by ``market``: each market is an independent set of feeds, and all
windows and joins partition on it.
"""
