"""Built-in jobs that run on a directory of tables, grouped by subject.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write accept an ``output``
directory, which defaults to shared scratch space; no job writes to ``data_dir``. If a job's result
can be expressed in plain SQL, a ``.sql`` file with the job's name is included in the same package.
"""
