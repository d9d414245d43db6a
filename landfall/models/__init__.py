"""Lightweight statistical models of entity delivery patterns, fitted by aggregating all rows."""
