"""End-to-end jobs.  Each takes a SparkSession and the folder holding the
input tables, reads what it needs and returns its result as a DataFrame.
Jobs that store results write them under the shared folder of the session."""
