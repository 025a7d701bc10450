"""Column expressions shared by the whole library. All of them run in the JVM."""
