"""Company reviews: parse stored HTML pages into tables and CSV files."""
