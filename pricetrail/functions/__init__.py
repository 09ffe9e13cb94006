"""Column expressions for amounts, timestamps and text.

Functions whose name ends in `_sql` take and return SQL text rather than a `Column`, so that
DataFrame jobs and published catalog views share one definition of each rule.
"""
