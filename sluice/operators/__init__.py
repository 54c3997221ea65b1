"""Table-level operators: DataFrame in, DataFrame out, native expressions only."""
