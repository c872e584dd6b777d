"""DataFrame -> DataFrame operators: filters, joins, watermarks and aggregates."""
