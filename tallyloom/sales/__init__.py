"""Parsing and reporting of video game sales."""
