"""DataFrame-to-DataFrame operators: sums, stop-word removal, joins, scoring, ranking."""
