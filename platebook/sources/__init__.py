"""Readers for registration data and writers for output tables."""
