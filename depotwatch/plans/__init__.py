"""Jobs grouped by subject. Each takes a Spark session and the input table directory, and returns a DataFrame.

Jobs that write output take ``out_dir``. Given the same directory again, a job resumes or reruns idempotently;
if omitted, it uses a new directory under ``spark.checkpoint.dir``. Where the result can be expressed
in SQL, a ``.sql`` file named after the job sits next to its code, and the tests compare the two.
"""
