"""Column expressions: pure functions of columns that stay inside Spark codegen."""
