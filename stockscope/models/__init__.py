"""Models trained on the weekly feeds."""
