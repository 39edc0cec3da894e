"""Incremental runs: the feed read as a stream of deliveries, folded into stored tables."""
