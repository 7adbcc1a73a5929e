"""Readers for the log and its side inputs."""
