"""Reusable DataFrame operators: cleaning, flattening, joins, baskets, models."""
