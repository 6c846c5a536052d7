"""DataFrame operators: cleaning, joins, weighted aggregation and ranking."""
