"""Preparation of text corpora for language-model training.

Each module holds one operator on a ``documents`` table; ``queries`` applies
them to a whole table. The rest of the library does not use this package.
"""
