"""Multi-step jobs that compose the operators and write their results."""
