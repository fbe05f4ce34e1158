"""Jobs over a folder of tables, one function per job, each taking ``(spark, base_dir)``."""
