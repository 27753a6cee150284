"""Skew-resistant joins, windows, percentiles and connected components."""
