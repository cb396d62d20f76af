"""Operators that prepare language-model training data from crawled documents."""
