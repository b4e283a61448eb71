"""DataFrame -> DataFrame operators: cleaning, joins, aggregates, rankings and reports."""
