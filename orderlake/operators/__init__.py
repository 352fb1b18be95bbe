"""Pure DataFrame transforms: merges, KPIs, anomalies, reports and checks."""
