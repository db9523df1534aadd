"""Factor computation and evaluation."""
