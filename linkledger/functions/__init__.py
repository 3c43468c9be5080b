"""Column expressions for labels, timestamps, platforms, money and text. All of them run inside the JVM."""
