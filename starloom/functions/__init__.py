"""Column expressions. All use Spark's built-in functions and are safe in ANSI mode."""
