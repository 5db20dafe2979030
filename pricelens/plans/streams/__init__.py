"""Jobs that read their input as a stream."""
