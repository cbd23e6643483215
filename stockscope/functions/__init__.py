"""Column expressions for parsing numbers, keys, months and headers in export files."""
