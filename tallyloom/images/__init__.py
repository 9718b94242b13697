"""Colour analysis of icon collections."""
