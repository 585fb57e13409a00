SELECT * EXCLUDE (run_at) FROM ${chart_versions}
