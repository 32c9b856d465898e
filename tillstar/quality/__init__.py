"""Data quality reports on issues in the exports and their impact on reported metrics."""
