"""Reusable, skew-resistant DataFrame transformations, designed so that no single key overloads a task."""
