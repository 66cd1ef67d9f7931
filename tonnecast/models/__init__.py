"""Vectorized operations that Spark tasks apply to the time series in their partition.

A *batch* is a matrix with one row per month and one column per series. It spans whole years, all series end
in the last row, and missing months are NaN. Columns are processed independently.
"""
