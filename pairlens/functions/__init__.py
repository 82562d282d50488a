"""Column expressions: text cleaning and classification, test statistics, formatting."""
