"""Reusable DataFrame operators: statistics, exact quantiles, versions, sequences and merges."""
