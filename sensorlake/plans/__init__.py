"""Jobs: each function takes a session and the folder holding the tables and
returns the job's result as a DataFrame. They compose the operators and the
sources; the operators hold the logic."""
