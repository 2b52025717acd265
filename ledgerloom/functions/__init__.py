"""Column expressions. Each takes columns or column names and runs inside the JVM."""
