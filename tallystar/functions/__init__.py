"""Column expressions for money, dates and text. All of them run natively in the JVM."""
