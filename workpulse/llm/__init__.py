"""Operators that turn a document corpus into training data.

Scoring, filtering, deduplication, decontamination, packing and keyed token
storage.  Nothing else in the library imports this package.
"""
