"""End-to-end jobs: curation, the batch reports, the dashboard datasets and
incremental refresh."""
