"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a ``documents``-like DataFrame and, at its
end, the query that applies it to the tables below a folder. Nothing else in
the library imports this package.
"""
