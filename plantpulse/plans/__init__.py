"""Named batch jobs: each reads a folder of tables and returns a DataFrame.

Every job has the signature ``job(spark, folder, **parameters)``. Jobs that
must leave files behind (quarantine, exports, stores) write them under the
session's shared folder unless a path is given.
"""
