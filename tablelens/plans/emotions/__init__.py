"""Facial emotion recognition from images."""
