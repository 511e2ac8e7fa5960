"""Data quality checks and repairs for the silver tables. Failed checks produce report rows and never raise."""
