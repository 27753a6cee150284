"""Shared test helpers: builders, synthetic data and naive reference implementations."""
