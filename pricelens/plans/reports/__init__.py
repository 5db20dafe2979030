"""Jobs that build, store, export and import the price reports."""
