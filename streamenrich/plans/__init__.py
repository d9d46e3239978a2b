"""Jobs and reports, each a function ``(spark, tables_folder) -> DataFrame``."""
