"""Column expressions for topics, words, dates and strict JSON. All run in the JVM, without Python UDFs."""
