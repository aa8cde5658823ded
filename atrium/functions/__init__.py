"""Column expressions. All use Spark built-in functions and return null instead of raising on invalid input."""
