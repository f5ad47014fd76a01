"""DataFrame operators: transforms, joins, position queries, views and versions."""
