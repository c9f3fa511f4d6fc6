"""Readers for exported tables, logs, sitemap files and live site databases."""
