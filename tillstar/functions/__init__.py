"""Column expressions for text, numbers, dates, money and CSV."""
