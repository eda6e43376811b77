"""DataFrame operators: profiling, quality, cleaning, statistics and more."""
