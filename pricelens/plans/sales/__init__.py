"""Jobs that process the five sales tables."""
