"""Whole jobs over a data folder.

Each public function here takes ``(spark, data_dir)``, reads the landed tables
of that folder, runs the job on Spark and returns its result as a DataFrame.
Jobs that publish tables write them under the session's shared folder (see
``wagerwise.workspace``) and replace them on every run.
"""
