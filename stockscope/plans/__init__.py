"""Whole jobs taking ``(spark, root)``, where ``root`` is the folder of input tables.

Each job reads the tables it needs with ``read_table``, runs the operators and,
where the job lands data, writes its output tables under the warehouse.  The
returned DataFrame is the job's result.
"""
