"""Readers, writers and decoders of raw inputs."""
