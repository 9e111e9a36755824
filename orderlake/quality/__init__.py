"""Data quality checks for landed files, field extraction and stored orders."""
