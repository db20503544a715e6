"""The analyses: pure functions from trace DataFrames to result DataFrames."""
