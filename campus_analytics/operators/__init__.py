"""DataFrame -> DataFrame operators: routing, normalising, rules, joins, windows, reports."""
