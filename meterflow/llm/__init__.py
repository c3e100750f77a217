"""Operators that turn a crawled document corpus into training data."""
