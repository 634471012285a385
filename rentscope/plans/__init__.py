"""Whole jobs over a data folder.  Each public function of ``jobs`` takes
``(spark, data_dir)`` and returns the job's result as a DataFrame."""
