"""Profiles, load pipelines, checks and reports built from the shared operators."""
