"""End-to-end pipelines, from a raw table to saved results. A ``Study`` defines the column roles for each one."""
