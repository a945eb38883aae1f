"""The data work: pure DataFrame -> DataFrame operators for batch and streams."""
