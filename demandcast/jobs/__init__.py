"""Batch jobs that maintain tables, models and reports in an output directory. All are safe to rerun."""
