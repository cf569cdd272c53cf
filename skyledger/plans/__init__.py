"""End-to-end pipelines that chain several jobs, from the raw feed to dashboard datasets."""
