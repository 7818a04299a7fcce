"""Query plan utilities for distributing work evenly: hot keys, ordered scans, joins, lineage truncation and graphs."""
