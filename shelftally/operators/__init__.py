"""Domain-independent operators: ranking, skew-resistant joins, graph algorithms and neighbour search."""
