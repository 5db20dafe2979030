"""Column expressions. All of them run in the JVM and return null instead of raising on invalid input."""
