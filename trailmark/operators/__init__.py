"""DataFrame operators of the clickstream warehouse, grouped by subject."""
