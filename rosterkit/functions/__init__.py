"""Column expressions.  Each function returns a ``Column`` built only from Spark's
built-in expressions, so it runs inside whole-stage code generation."""
