"""Distributed operators that are independent of the payments domain: ordering, quantiles, graphs and forests."""
