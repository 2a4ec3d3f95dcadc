"""Readers for invoice tables and uploaded CSV exports."""
