"""Trading strategies based on the stored alpha scores."""
