"""Publish the catalogue as named tables and downloadable files, and assign stable work ids."""
