"""Batch jobs that process source data through the bronze, silver and gold layers."""
