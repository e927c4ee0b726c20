"""Table operators: cleaning, splitting, indexing, features, models and measures."""
