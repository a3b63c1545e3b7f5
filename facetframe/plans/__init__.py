"""Search specifications: query predicates, sort orders and search requests."""
