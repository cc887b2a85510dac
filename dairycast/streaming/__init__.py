"""Continuous jobs: sale lines cleaned as delivery files land, and a live monthly panel."""
