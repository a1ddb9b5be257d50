"""Audience, consent and viewing analytics for a video-streaming service, built on Spark."""
