"""Generic DataFrame transformations, parameterized by keys, time columns and periods.

Most are lazy and only build a query plan. Operators that iterate, or that need input statistics to choose a strategy,
run Spark jobs eagerly and materialize intermediate results in the shared scratch directory.
"""
