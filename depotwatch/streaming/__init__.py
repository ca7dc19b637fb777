"""Streaming query lifecycle and health tracking, and the monitor's three feeds."""
