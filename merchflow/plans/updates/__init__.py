"""Incremental updates to stored tables from the ERP and shop change feeds."""
