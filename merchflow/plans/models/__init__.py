"""Segmentation, estimation and forecasting models fitted on catalogue data."""
