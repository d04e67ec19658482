"""Operators that turn raw text and web pages into training data for language models.

Every operator takes a DataFrame and returns it with result columns added. Existing columns pass
through unchanged, unless a result column of the same name overwrites them. ``queries`` applies each
operator to the tables of a data folder. Nothing else in binderlake depends on this package.
"""
