"""Column expressions for time, geometry and counting. All run inside the JVM."""
