"""Operators that turn a raw text corpus into training data.

A corpus is a DataFrame with `doc_id` and `text` columns. Operators that add columns overwrite any
existing columns with the same names; other operators ignore columns they do not need. The rest of
the library does not depend on this package.
"""
