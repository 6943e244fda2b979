"""Query jobs: each takes (spark, data_dir, ...) and returns a DataFrame.

A job reads the research tables below ``data_dir`` and composes operators into
one Spark plan; nothing is collected to the driver.
"""
