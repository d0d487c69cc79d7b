"""Reusable DataFrame operators: unnesting, keep-newest de-duplication, page resolution
and run audits, constraint checks and connected components."""
