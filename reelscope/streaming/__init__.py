"""Streaming report maintenance."""
