"""Plan the daily fetch and validate the landed pages."""
