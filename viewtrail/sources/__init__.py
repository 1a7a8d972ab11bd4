"""Readers, decoders and writers for the stored tables and the raw inputs."""
