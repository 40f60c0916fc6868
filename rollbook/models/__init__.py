"""Models trained on the stored enrollment returns."""
