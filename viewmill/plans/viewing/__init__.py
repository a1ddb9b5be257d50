"""Viewing record ingestion and metrics on what and how much users watch."""
