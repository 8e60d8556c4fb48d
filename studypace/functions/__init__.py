"""Column expressions for dates, measures and labels. All of them run inside the JVM."""
