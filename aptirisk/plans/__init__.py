"""End-to-end jobs: training table, scoring table, ensemble training, batch scoring."""
