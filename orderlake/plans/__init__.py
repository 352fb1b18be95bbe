"""Jobs over lake tables and the query entry points built on them."""
