"""Delivery and demand reports over the clean orders."""
