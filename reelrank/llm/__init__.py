"""Text corpus preprocessing for language model training.

Each module implements one operator, and ``queries`` applies them to a directory of tables.
Operators that add columns overwrite columns of the same name and preserve all others.
Null text is always treated as empty, and an empty table produces an empty result. Row-wise
operators return the same result for duplicate rows and ignore columns they do not reference.
"""
