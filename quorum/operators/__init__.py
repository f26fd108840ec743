"""DataFrame-to-DataFrame jobs: silver, gold, reports, ingest, quality and member analytics."""
