"""dishpatch: food-delivery analytics on Spark.

Loads and validates the operational tables of a food-delivery business
(users, customers, addresses, restaurants, menu items, couriers, orders,
order lines, payments, deliveries, reviews and a change feed), keeps
derived totals and ratings current, and builds reports, feature tables
and models as DataFrame, Structured Streaming and MLlib jobs.
"""

__version__ = "0.1.0"
