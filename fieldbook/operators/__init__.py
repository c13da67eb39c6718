"""DataFrame operators of the panel."""
