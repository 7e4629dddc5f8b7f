"""Predefined batch jobs.

Each job takes a SparkSession and ``data_dir``, the directory containing the input tables, and
returns a DataFrame. The other arguments have the same meaning in every job:

``output_dir``
    Output directory, with one subdirectory per result. Defaults to a new directory under
    ``spark.checkpoint.dir``, and its path is logged.
``basetable_dir``, ``holdout_dir``
    A saved training or holdout base table to load instead of rebuilding it from the inputs.
``model_dir``, ``features_dir``
    A saved model or feature space to load instead of refitting it.
``predictions_dir``
    The saved output of a training job to evaluate instead of the baseline.

Each job's companion ``*_sql`` module is a plain SQL reference implementation that the tests
compare the job against.
"""
