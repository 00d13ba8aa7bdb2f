"""Models trained on the stored readings."""
