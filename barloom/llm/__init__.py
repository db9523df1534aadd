"""Language model training data preparation: filtering, deduplication, scoring and tokenization."""
