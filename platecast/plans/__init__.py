"""The jobs. Each takes a session and the folder of the source tables and returns a DataFrame."""
