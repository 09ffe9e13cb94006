"""Datasets for the price dashboard: KPIs, price series, biggest drops and category statistics."""
