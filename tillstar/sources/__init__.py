"""Data sources and sinks: exports, uploads, raw tables and published tables."""
