"""The warehouse layers: staging (bronze), cleaned tables (silver) and star schema (gold)."""
