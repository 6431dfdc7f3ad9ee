"""Data quality checks for individual polls and audits of the stored tables."""
