"""Data quality checks for source files, staged trips and the stored star schema."""
