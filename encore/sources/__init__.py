"""Readers for the delivered raw tables and for raw text formats."""
