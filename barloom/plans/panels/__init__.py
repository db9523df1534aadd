"""Building and maintaining panels."""
