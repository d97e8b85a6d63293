"""DataFrame operators over flows and verdicts: filters, joins, counts, timelines, ordering, store upkeep."""
