"""Tabular regression: train/test splitting, feature encoding, five model types, evaluation and scoring."""
