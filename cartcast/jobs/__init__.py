"""Batch jobs that read and write folders and are safe to rerun after an interruption."""
