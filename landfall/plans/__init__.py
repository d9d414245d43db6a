"""Load planning: per-entity settings, the configuration table and watermarks."""
