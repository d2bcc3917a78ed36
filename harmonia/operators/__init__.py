"""DataFrame-to-DataFrame jobs: crosswalks, concept maps, staging, routing and target tables."""
