"""Column expressions for timestamps, text, arithmetic and statistics. All of them run inside the JVM."""
