"""DataFrame-in, DataFrame-out operators of the four job families."""
