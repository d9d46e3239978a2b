"""The enrichment job and its monitors as checkpointed Structured Streaming queries."""
