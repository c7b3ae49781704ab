"""Streaming operators whose results are independent of row arrival order."""
