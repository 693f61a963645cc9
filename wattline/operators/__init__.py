"""Operators: DataFrame-to-DataFrame steps of the feed, load, mart and analysis jobs."""
