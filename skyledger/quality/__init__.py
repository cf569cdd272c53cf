"""Enforce the source database's constraints on uploads, and audit its data."""
