"""Incremental jobs that update results as data arrives, at a cost proportional to the new data."""
