"""Column expressions for text, counts, timestamps, URLs, JSON and HTML. All run in the JVM."""
