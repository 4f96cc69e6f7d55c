"""Structured Streaming jobs that keep tables and archives up to date as readings and files arrive.

Readings can arrive months late and must still be processed, so no job uses a watermark. Each job
checkpoints to its own folder and resumes from there without losing or duplicating rows.
"""
