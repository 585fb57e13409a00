"""Readers for landing zone inputs and writers for output tables."""
