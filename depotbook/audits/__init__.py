"""Audits that reconcile report figures and detect data quality issues in the inputs."""
