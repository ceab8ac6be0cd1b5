"""Column expressions: dates, rounding, statistics and error metrics. All are evaluated in the JVM."""
