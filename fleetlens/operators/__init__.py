"""General DataFrame operators: delimited strings, dataset comparison, sparse matrices,
blocker-chain walks, cumulative-counter deltas, sketches and clustering."""
