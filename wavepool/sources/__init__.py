"""Readers for the archive's tables and wave files, and storage for results."""
