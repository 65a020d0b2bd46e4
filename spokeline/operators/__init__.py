"""Generic DataFrame operators: deduplicate, quality rules, validation, merges, history,
change feeds, anomaly rules, governance and audit."""
