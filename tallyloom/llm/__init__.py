"""Operators that turn raw web text into training data for language models.

All operators follow the same conventions. Null text is treated as empty. Texts are never truncated. Column names are
passed as parameters, and an output column overwrites any input column of the same name; all other names are safe.
Nothing outside this package imports it.
"""
