"""Models trained on historical editorial data, and embeddings computed without a hosted service."""
