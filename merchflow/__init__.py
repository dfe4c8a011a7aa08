"""Reconcile a merchant's ERP, web shop and id bridge table on Spark, and publish revenue and price segments."""

__version__ = "0.1.0"
