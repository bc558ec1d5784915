"""End-to-end jobs taking ``(spark, data_dir)``, each beside the reference SQL
(DuckDB dialect) that states what it returns."""
