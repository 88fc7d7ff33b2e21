"""Relational operators over governance DataFrames."""
