"""Warehouse assembly and the sales, stock and feedback reports."""
