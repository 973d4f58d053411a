"""Time zones, time segments, episodes and feature families."""
