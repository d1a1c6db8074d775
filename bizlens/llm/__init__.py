"""Operators that prepare text corpora for language-model training.

Each module holds one operator over plain DataFrames; :mod:`bizlens.llm.queries`
binds them to a folder of tables.  Nothing else in the library imports this
subpackage.
"""
