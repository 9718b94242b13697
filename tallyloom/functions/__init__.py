"""Row-level column expressions shared across jobs."""
