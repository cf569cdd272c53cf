"""Build a Data Vault and reporting marts from a database's CDC feed with Spark."""
