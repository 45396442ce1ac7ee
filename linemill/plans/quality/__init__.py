"""Data quality reports across sources."""
