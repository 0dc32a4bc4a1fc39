"""Jobs built from the operators. Each module documents its jobs; functions
named ``*_job`` take ``(spark, source_dir)``, read the landed tables under
``source_dir`` and return the result DataFrame (after storing it, for jobs
that maintain a stored table)."""
