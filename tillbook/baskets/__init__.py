"""Market basket analysis: product co-occurrence and purchase sequences."""
