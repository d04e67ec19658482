"""Reusable DataFrame transformations used to compose the plans."""
