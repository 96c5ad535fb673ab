"""Prepare a text corpus for language-model training: filtering, deduplication, mixing and tokenization.

Unless documented otherwise, an operator preserves its input rows and columns and appends its result columns.
A result column replaces an input column of the same name; no other input column name can cause a collision.
"""
