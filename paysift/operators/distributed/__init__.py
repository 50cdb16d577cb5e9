"""Joins, running totals, quantiles and sliding windows that stay exact and parallel under key skew."""
