"""Graph analyses of the catalogue. Each iteration runs a few joins and materializes the result to shared storage."""
