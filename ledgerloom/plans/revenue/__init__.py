"""The revenue subledger: allocation, recognition schedules, postings and balances."""
