"""Multi-step pipelines: publishing, curating and reporting."""
