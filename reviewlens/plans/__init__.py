"""Jobs: each reads the stored tables of a data folder and runs one analysis.

Every job has the signature ``job(spark, data_dir, ...) -> DataFrame``. Jobs
that publish tables or reports write them under the session's shared work
folder (see :mod:`reviewlens.session`) unless given an output folder.
"""
