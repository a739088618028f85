"""Operators that prepare text, vectors and web captures as training data for language models.

Nothing else in the library imports this subpackage. Each module holds one
operator with its own general interface; ``queries`` applies them to the
tables of a folder.
"""
