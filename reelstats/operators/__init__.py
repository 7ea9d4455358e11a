"""Reusable DataFrame operators: filters, joins, aggregates, de-duplication, top-k, ordering."""
