"""Column expressions. All are compositions of built-in functions and run inside the JVM."""
