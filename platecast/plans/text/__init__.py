"""Jobs that derive tokens, term weights, scores and clusters from reviews and tips."""
