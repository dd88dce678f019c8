"""Column expressions for parsing numbers, CSV fields, timestamps and model inputs."""
