"""Datasets for the models."""
