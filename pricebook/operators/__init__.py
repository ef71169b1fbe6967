"""DataFrame-to-DataFrame steps: records, joins, aggregates, labelling, ordering."""
