"""End-to-end jobs: preparation, warehouse load, reports, enrichment."""
