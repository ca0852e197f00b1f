"""Learned models over the coverage history: gap risk scoring and gap count forecasts."""
