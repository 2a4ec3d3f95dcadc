"""Whole jobs: the published report, incremental merges and the runnable queries."""
