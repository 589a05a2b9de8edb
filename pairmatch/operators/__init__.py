"""DataFrame operators: item preparation, pair enrichment, features, fitted statistics,
exact random splits and ranking metrics."""
