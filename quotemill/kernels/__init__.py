"""Small NumPy routines that tasks run on one bounded series, block or tile."""
