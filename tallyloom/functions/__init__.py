"""Column expressions, plus a parser for individual HTML pages."""
