"""The analyses: each takes bar (and other) DataFrames and returns a lazy DataFrame."""
