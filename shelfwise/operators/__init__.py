"""Warehouse operators: surrogate keys, dimension and fact loads, checks."""
