"""Column expressions: text cleaning and duration measures."""
