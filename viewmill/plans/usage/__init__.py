"""App usage analytics based on the service's first-party screen view log."""
