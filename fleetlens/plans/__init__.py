"""Datasets of the fleet pipeline and the reports over them."""
