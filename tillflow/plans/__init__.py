"""The queries: one function per question, from DataFrames to a DataFrame."""
