"""Models trained on the corpus or on held-out tracks."""
