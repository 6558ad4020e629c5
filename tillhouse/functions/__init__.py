"""Column expressions for string parsing, monetary amounts and dates. All run in the JVM."""
