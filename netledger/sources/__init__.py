"""Reading the raw inventory tables and writing the tables the jobs produce."""
