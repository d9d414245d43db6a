"""Read-only audits of raw data, curated data, and the differences between them."""
