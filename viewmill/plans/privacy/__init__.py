"""Processing of data erasure (right to be forgotten) requests."""
