"""End-to-end jobs: each reads the tables in `data_dir`, processes them and returns its result.

Jobs that write output also take `out_dir`, the directory for their tables, rejected rows and
checkpoints. Rerunning a job with the same `out_dir` resumes it. Without one, the job uses a scratch
directory. The `.sql` file next to a job is the equivalent DuckDB query, which tests compare it to.
"""
