"""Readers for the operational tables, the record log and other inputs."""
