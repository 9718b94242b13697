"""Cleaning and profiling of one-minute building sensor readings."""
