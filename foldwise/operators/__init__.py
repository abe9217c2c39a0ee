"""DataFrame operators of the studies."""
