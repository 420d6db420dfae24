"""Column expressions: parsing, probabilities and event vectors."""
