"""DataFrame operators: filters, measures, frequencies, the report engine and dashboard tables."""
