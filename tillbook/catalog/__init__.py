"""Product and vendor master data: current records, history, misspellings and duplicates."""
