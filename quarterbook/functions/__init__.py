"""Column expressions for cleaning and formatting. All use built-in Spark functions, with no Python UDFs."""
