"""Text preprocessing for language-model training. Nothing else in the library imports this package.

Unless documented otherwise, each operator returns one row per input row (including duplicates and
null ids), treats null text as empty, and never truncates text. It preserves the input columns and
adds its own, overwriting any with the same name. An empty input produces an empty result with the
usual output columns.
"""
