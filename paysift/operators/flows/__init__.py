"""Temporal payment patterns: bursts, relays, chains, time-ordered cycles, fund tracing and schemes."""
