"""Reading catalogue tables and writing job outputs."""
