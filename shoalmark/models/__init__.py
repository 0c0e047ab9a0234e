"""Statistical models of survey data.

Spark aggregates the data into sufficient statistics or partitions it into tiles of bounded size.
NumPy operates only on those aggregates and tiles.
"""
