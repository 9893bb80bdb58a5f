"""DataFrame -> DataFrame building blocks; each works on a batch table and, where Spark allows, a stream."""
