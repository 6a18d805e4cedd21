"""Model fitting whose data passes run on Spark; only model-sized
statistics (means, cross-product matrices, coefficients) reach the driver."""
