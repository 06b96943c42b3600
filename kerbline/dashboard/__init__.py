"""Dashboard measures and the datasets used by the dashboard pages."""
