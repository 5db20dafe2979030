"""Input readers and output writers: declared schemas, report directories and incremental tables."""
