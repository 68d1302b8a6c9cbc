"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own DataFrame interface; ``queries``
binds them to a folder of tables. Nothing outside this package imports it.
"""
