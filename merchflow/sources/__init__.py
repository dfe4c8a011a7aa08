"""Schemas and readers for the merchant's extracts, archives and change feeds."""
