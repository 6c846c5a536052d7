"""Schemas, readers and writers for the three feeds and their wire formats."""
