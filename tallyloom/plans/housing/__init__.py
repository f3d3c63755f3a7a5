"""Property sales: full batch cleaning and incremental updates from a change feed."""
