"""Catalog tables and the load jobs that fill them."""
