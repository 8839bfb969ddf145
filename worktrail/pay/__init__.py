"""Salary analytics by person, title and location."""
