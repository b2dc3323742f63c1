"""DataFrame operators for profiling, cleaning, encoding and comparing any table."""
