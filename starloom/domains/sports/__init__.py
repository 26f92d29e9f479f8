"""Match results and betting lines: records, trends, standings and a warehouse."""
