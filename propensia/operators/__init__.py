"""DataFrame operators of the propensity workflow."""
