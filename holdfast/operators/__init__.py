"""Generic operators that take DataFrames and column names and are independent of the five tables' schemas."""
