"""Predefined jobs over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

Jobs select inputs and business parameters and delegate processing to the other packages. A job
that writes also takes an `output_dir`, which defaults to a new directory under the session's
`spark.checkpoint.dir`. Passing the directory of an earlier run resumes or repeats that run.
"""
