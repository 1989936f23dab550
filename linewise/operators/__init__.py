"""Reusable DataFrame-to-DataFrame steps built from Spark's built-in operators."""
