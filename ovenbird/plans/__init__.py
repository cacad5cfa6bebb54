"""Batch jobs. Each takes a session and the folder of its input, and returns its report.

Jobs that write something also take ``out_dir``. They never touch their input: they publish a new snapshot
there, which the next job can take as its ``data_dir``. Without ``out_dir`` a job is a dry run whose output
goes to scratch space and lasts as long as the application.

Each ``*_sql`` module states the same reports as plain DuckDB SQL, which the tests compare the jobs with.
"""
