"""Job definitions. Each job takes its inputs, paths, tables and thresholds as arguments."""
