"""Models trained on marketplace data: product recommendations and review sentiment."""
