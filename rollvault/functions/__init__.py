"""Column expressions for text, timestamps, JSON, encryption and ordered checks. All run inside the JVM."""
