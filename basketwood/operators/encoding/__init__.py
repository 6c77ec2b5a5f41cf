"""Category discovery and numeric encoding for tables of string columns."""
