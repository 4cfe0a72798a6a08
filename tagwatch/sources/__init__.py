"""Readers of the input tables and the frame wire codec."""
