"""Storage layer for jobs: scratch tables, versioned outputs and upsert tables."""
