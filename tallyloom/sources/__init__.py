"""Readers, declared schemas and output tables."""
