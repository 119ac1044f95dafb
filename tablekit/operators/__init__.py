"""Table-to-table steps: cleaning, joins, aggregates, sorting, sets, ML and graphs."""
