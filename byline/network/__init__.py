"""Graph algorithms on the co-authorship network."""
