"""Jobs that combine operators with reads and writes, from individual steps to the full sync pipeline."""
