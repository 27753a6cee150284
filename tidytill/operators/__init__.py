"""DataFrame transformations for profiling, cleaning and reporting."""
