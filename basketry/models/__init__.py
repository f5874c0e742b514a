"""Models trained on baskets and ratings, each with an evaluation on held-out data."""
