"""Read inputs against their declared schemas and publish results."""
