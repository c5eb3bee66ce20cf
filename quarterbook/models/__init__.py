"""Models trained on the expense table with Spark ML."""
