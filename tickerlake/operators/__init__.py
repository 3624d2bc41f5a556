"""DataFrame-to-DataFrame building blocks: lookups, aggregates, joins,
rankings, boards, upserts, the customer warehouse and data checks."""
