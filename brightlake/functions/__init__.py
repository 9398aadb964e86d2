"""Column expressions: JSON kinds, text normalisation and money."""
