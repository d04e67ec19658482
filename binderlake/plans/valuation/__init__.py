"""Valuation reports by card, set and card characteristic."""
