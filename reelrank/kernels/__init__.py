"""NumPy kernels that run inside Spark tasks on one bounded block of rows.

The calling operators handle partitioning, shuffling and merging.
"""
