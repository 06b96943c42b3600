"""Crash analyses by time, location and road user."""
