"""Data quality audits and checks for duplicate, missing and inconsistent data."""
