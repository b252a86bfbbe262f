"""Gym registry maintenance and scrape endpoint resolution."""
