"""Readers for the input tables and the bronze JSON zone."""
