"""Column expressions. They all run inside the JVM and never start a job."""
