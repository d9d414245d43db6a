"""Configuration and control totals for the general ledger, the largest entity in an ERP export."""
