"""Jobs that load and maintain a warehouse."""
