"""Readers for the fleet tables and the snapshot topics."""
