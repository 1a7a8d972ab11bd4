"""Read-only analyses: each takes DataFrames and returns a DataFrame."""
