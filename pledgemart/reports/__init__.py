"""Reporting layer over the mart: named metrics, standard reports, health checks and dashboards."""
