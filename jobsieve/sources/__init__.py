"""Data sources and sinks: input tables, the job store, exports and scratch space."""
