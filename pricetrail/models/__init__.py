"""Core models: staged observations and the daily price history derived from them."""
