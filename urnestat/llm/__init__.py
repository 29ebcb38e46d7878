"""Operators that turn raw text, pages and embeddings into training data.

Each module holds one operator with its own interface and a job of ``(spark, root)``
that applies it to a whole table.
"""
