"""DataFrame-in, DataFrame-out operators of the delay-model workflow."""
