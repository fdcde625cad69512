"""DataFrame -> DataFrame operators: interval algebra, maintenance, registry and queries."""
