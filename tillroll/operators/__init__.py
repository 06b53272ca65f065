"""DataFrame transformations used to build the monthly reports."""
