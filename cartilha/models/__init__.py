"""Statistical models. Spark aggregates the data into moments; the driver fits using only those."""
