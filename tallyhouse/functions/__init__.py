"""Column expressions for the cleaning, parsing and rounding rules. All of them run in the JVM."""
