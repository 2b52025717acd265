"""Month-end close: input validation and a single entry point for all monthly reports."""
