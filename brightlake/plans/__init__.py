"""Jobs of the lakehouse: each module builds bronze, silver or gold tables as DataFrame plans.

Functions named ``*_job(spark, source_dir)`` read the landed source tables in
``source_dir`` and return the job's result as a DataFrame.
"""
