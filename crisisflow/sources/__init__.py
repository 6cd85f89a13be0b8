"""Readers and writers for the raw inputs."""
