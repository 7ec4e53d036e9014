"""Column expressions for distances, coordinates, timestamps and report formatting. All of them run in the JVM."""
