"""Commerce analytics on Spark.

Loads store, marketplace and campaign data into a star schema, builds sales,
inventory and campaign marts, computes dashboard KPIs and ad-hoc reports, and
cleans, reconciles and upserts marketplace, shop-chain and recruiting feeds.
Every job is a function from DataFrames to DataFrames built from Spark's own
expressions; I/O happens only at the edges (``ledgerline.sources``).
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
