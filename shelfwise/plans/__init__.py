"""Jobs and named queries that read a folder of tables and compose the operators."""
