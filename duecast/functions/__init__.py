"""Column expressions. Everything here is evaluated by the JVM, one row at a time."""
