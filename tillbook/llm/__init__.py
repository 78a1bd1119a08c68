"""Preparation of training text: filtering, de-duplication, scoring, mixing and packing."""
