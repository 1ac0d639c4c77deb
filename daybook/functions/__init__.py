"""Row-level rules as column expressions. They all run inside the JVM; the library uses no Python UDFs."""
