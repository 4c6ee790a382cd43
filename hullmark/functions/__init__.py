"""Column expressions and transformations for text, measurements, time and geospatial data. All run in the JVM."""
