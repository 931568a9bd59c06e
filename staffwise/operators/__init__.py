"""Reusable DataFrame operators: group comparisons, ranking, runs, pairs,
hierarchies and data-quality checks."""
