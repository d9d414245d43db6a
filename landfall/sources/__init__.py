"""Readers for the raw zone: its entities, schema files, storage log and file formats."""
