"""Column functions usable on DataFrames and, once registered, from SQL."""
