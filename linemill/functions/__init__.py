"""Column expressions. Everything here runs in the JVM and requires no shuffle."""
