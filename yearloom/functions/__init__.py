"""Column expressions for cells, labels, years and CSV text. All of them run in the JVM."""
