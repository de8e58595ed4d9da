"""Streaming jobs for incremental document ingestion.

Each job processes all available files and then stops. When rerun with the same output folder, it
resumes where it left off without losing or duplicating rows.
"""
