"""Batch jobs that compose operators into stages and write their tables to an output directory."""
