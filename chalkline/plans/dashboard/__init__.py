"""Dashboard tables and analyses of the same data."""
