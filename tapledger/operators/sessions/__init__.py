"""Sessionization by open/close events or inactivity gaps, and analysis of in-session activity."""
