"""Ready-made jobs over the record tables.

Each job is a function of ``(spark, tables_dir)`` that reads the tables it
needs from ``tables_dir`` and returns a DataFrame; jobs that write output write
under a fresh folder of the checkpoint root and return what they wrote, read back.
"""
