"""End-to-end jobs.  Functions named after a job take ``(spark, data_dir)``,
read the stored tables they need from ``data_dir`` and return a DataFrame."""
