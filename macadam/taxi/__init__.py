"""Taxi trip cleaning, revenue and route analysis, fare outlier detection and tip modelling."""
