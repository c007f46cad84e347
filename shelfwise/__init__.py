"""Retail replenishment analytics on Spark.

Daily store orders and warehouse stock snapshots are turned into per-supplier
purchase orders with an audit trail, alongside sales and stock reports,
profiling and data-quality checks.  Every operator is a function from
DataFrames to a DataFrame, so Catalyst sees one declarative plan.
"""

__version__ = "0.1.0"
