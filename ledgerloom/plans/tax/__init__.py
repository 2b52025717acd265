"""Reports on charges and their associated taxes."""
