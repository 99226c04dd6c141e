"""Jobs: each plan builds DataFrames from the lake's inputs and, where the
job owns a table, writes it. Functions named ``run_*`` take
``(spark, root)``, where ``root`` is the folder holding the input tables."""
