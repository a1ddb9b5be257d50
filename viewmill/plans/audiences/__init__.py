"""Marketing audience selection, sizing and delivery."""
