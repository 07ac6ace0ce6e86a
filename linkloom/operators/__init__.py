"""DataFrame transformations. Their helper columns are prefixed with two underscores."""
