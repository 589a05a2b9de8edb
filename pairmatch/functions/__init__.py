"""Column expressions used by the operators; all evaluate on the JVM."""
