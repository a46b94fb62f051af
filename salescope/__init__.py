"""salescope: sales-force analytics on Spark.

Cleans landed pharmaceutical sales extracts, builds and checks a star schema,
answers business questions, feeds dashboard datasets and backtests monthly
forecasts. Every job is a DataFrame-in, DataFrame-out function, so Catalyst
plans the whole job and the work scales with the cluster.
"""

__version__ = "0.1.0"
