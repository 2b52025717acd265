"""Billing journal jobs: loading, controls, receivables and monitoring."""
