"""Built-in queries. Each takes a Spark session and a data directory containing the tables in `schemas.TABLES`.

Queries that run a job process the whole table as a single backlog in a new directory under
`spark.checkpoint.dir`, then read back and return the job's output. To persist the output and resume the
job later, call the job directly or use the CLI.
"""
