"""Data sources and sinks: input tables, CSV and HTML files, stored tables and session tables."""
