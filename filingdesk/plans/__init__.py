"""End-to-end filing report pipelines: publishing jobs and queries over a data directory."""
