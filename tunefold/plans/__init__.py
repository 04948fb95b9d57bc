"""Query plans: chart load, silver, gold, serving views, dashboard reports, quality, ingest."""
