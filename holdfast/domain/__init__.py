"""Subscription domain logic: DataFrame transformations for data layers, summaries, marts, reports and features."""
