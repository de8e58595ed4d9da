"""Reusable DataFrame transformations that are independent of any source system."""
