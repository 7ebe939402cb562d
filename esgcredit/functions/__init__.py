"""Column-expression helpers shared by the jobs (JVM-side, no Python UDFs)."""
