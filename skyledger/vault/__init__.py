"""Load, read, maintain and audit a Data Vault: hubs, links and satellites with full history."""
