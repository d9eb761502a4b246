"""Built-in jobs over a dataset directory, each a function of ``(spark, data_dir)``.

A job passes the raw tables to the library and returns a DataFrame. Any tables it writes go into a
new warehouse in shared storage. If a job can be expressed in plain SQL, ``sql/`` has the
equivalent query under the job's name.
"""
