"""Structured Streaming versions of the loads and the shop totals."""
