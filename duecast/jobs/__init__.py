"""Batch jobs that execute plans, write outputs and log the results. All are safe to rerun."""
