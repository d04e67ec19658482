"""Analyses of price changes over time and price differences between stores."""
