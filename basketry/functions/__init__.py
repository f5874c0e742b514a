"""Column expressions for text fields, itemsets and metrics, using only built-in Spark functions."""
