"""Reports, statistics and audits over the graph and the staged records."""
