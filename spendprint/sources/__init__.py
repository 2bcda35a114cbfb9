"""Readers for the input tables and atomic writers for results."""
