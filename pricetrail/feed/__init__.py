"""The CSV feed of observations: validation, loading and export."""
