"""Predefined queries. Each takes `(spark, data_dir)`: a Spark session and a directory of input tables.

Queries only connect tables to operators. Those that modify the store work on their own copy in
scratch space, never on the inputs. Each module has a companion `<module>_sql.py` with equivalent
DuckDB SQL, and the tests compare the results of the two.
"""
