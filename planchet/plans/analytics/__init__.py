"""Analyses of the catalogue by period, tag, mint and handbook."""
