"""Price analytics: current deals, price movements, and store and category comparisons."""
