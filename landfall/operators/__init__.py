"""Reusable DataFrame transformations for jobs and audits."""
