"""DataFrame transformations. Each takes a DataFrame as its first argument, for use with ``DataFrame.transform``."""
