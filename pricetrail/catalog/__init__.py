"""Catalog of tracked and observed products: keys, versions, identity resolution and coverage."""
