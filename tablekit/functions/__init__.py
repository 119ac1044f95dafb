"""Column expressions. Each returns a ``Column`` built only from Spark built-ins, so it
stays inside whole-stage code generation."""
