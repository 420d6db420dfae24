"""Analyses of the payment graph beyond the two-hop export."""
