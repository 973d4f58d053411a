"""Readers, participant rosters, tracker payload flattening and writers."""
