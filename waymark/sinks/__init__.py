"""Sinks for non-tabular output: sitemap files and notifications."""
