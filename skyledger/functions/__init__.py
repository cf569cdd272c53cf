"""Spark SQL expression builders that return strings for ``selectExpr`` and ``where``."""
