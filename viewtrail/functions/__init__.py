"""Reusable column expressions, implemented with Spark built-in functions only."""
