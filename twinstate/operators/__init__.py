"""DataFrame-to-DataFrame operators of the twin engine."""
