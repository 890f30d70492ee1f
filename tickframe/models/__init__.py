"""Machine learning alternatives to the fixed rules and thresholds."""
