"""Readers that bring tables, streams, specs, documents and keyed dumps into DataFrames."""
