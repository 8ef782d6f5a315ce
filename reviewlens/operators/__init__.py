"""DataFrame-to-DataFrame operators: preparation, joins, rankings, statistics, segments, text."""
