"""cartlens: market-basket analytics and product recommendation on Spark.

The package turns retail order exports (orders, order lines, a product
catalog with aisles and departments, invoices, a model-store listing) into
clean basket tables, features, association rules, ALS recommendations,
offline ranking metrics and monitoring reports.  Every operator takes and
returns Spark DataFrames and leaves physical planning to Catalyst and AQE.
"""

__version__ = "0.1.0"
