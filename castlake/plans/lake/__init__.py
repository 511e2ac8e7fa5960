"""The daily pipeline: landed pages to silver tables to gold tables to chart data."""
