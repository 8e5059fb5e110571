"""End-to-end jobs that read the stored tables and return result DataFrames."""
