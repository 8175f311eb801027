"""Model fitting and evaluation as Spark jobs; only model-sized state reaches the driver."""
