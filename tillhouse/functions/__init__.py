"""Column expressions and SQL routines. All of them run inside the JVM."""
