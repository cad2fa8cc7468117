"""Readers for the customer export, survey submissions and control tables."""
