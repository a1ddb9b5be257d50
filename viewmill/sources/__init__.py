"""Utilities for reading inputs and writing results."""
