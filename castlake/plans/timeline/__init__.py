"""Time series analysis of the current catalogue by event date."""
