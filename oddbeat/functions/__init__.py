"""Column expressions. All of them are made of built-ins that run in the JVM."""
