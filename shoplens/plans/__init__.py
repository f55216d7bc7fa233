"""Ready-to-run queries and jobs: each takes (spark, folder of shop tables)."""
