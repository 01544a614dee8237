"""Generic keyed DataFrame operators.

Column names are parameters, and ``keys`` is an optional list of series-key
columns: with keys the work is partitioned by series and spreads over the
cluster; ``keys=[]`` treats the whole input as one series.
"""
