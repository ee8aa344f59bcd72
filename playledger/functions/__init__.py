"""Column expressions. All of them run in the JVM; the library has no Python UDFs."""
