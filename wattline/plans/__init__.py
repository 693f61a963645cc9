"""Jobs: each takes a Spark session and the folder holding the input tables and returns the
job's result as a DataFrame. Jobs that write put their output in a fresh folder under the
session's shared checkpoint folder."""
