"""Structural pattern detection on the account graph, represented as a directed edge list (`src`, `dst`)."""
