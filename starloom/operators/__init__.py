"""Domain-independent DataFrame transformations.

All are designed for skewed data, where one key, value or group accounts for a large share of rows.
"""
