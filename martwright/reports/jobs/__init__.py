"""Report jobs that run on source files or a warehouse. Monetary values are returned as doubles."""
