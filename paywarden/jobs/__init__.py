"""Batch jobs that read stored tables, apply the plans, and overwrite tables, views and reports."""
