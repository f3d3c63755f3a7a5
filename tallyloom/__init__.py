"""Explore, clean, profile and model large tables with PySpark.

``functions``, ``operators``, ``sources`` and ``ml`` are general building blocks. ``plans`` composes them
into batch jobs on epidemic reports, property sales, crop production and review pages, and ``streaming``
updates the same results incrementally as data arrives.
"""

__version__ = "0.1.0"
