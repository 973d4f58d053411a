"""Whole jobs: each reads a study folder of tables and returns a result DataFrame.

Every job is a function ``job(spark, data_dir)``. Jobs that must persist their
result write it under the session's shared folder (see ``sensekit.session``)
and return the written table.
"""
