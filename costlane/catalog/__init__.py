"""Definitions of upstream sources, cascade delete rules and output tables."""
