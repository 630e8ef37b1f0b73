"""Operators that turn web-scale text into training data: filters, de-duplication, packing, archives."""
