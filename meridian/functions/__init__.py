"""Column expressions: ``Column -> Column`` functions built from Spark built-ins."""
