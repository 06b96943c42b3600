"""Read raw input and publish results atomically."""
