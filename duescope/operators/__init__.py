"""Reusable DataFrame operators: filters, joins, aggregations, header conformance."""
