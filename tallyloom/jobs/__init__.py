"""Batch jobs that write tables. Each can safely be interrupted at any point and rerun."""
