"""DataFrame-to-DataFrame operators: staging, dimensions, the fact, marts,
quality checks, reports, audits, incremental maintenance, estimates, the zone
graph, learned models and reconciliation anomalies."""
