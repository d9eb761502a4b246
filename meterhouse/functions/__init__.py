"""Row-level expressions, all evaluated inside the JVM.

Arguments are column names or any other Spark SQL expression. Functions ending in ``_sql`` return
a SQL string, for use in view definitions or to build a wide projection in one call; the others
return a ``Column``. None depends on the session time zone.
"""
