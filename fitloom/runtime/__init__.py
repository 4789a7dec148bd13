"""Runtime utilities: Spark sessions, shared storage, size limits and NumPy execution inside Spark tasks."""
