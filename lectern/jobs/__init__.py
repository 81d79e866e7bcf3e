"""Batch jobs that read and write folders. Each is safe to interrupt at any point and rerun."""
