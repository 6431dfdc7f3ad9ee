"""The jobs, ready to run: each takes a session and a data folder and returns its result as a DataFrame.

A job only connects tables, library functions and output folders. One that stores something takes an `output_dir`,
in which it carries on from its last run; without one it makes a trial run in a new working folder.

`sql/<job>.sql` states the same result as a plain DuckDB query, for the jobs where SQL can. The tests hold the two
against each other.
"""
